"""Exact deduplication: group texts by a 128-bit hash, then compare their bytes within each group."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce
from string import ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voucherbook.llm.documents import (
    content_hash,
    doc_id,
    select_documents,
    text_or_empty,
    text_version_hash,
)
from voucherbook.operators.lookup import lookup
from voucherbook.operators.sieve import split_by_key_membership
from voucherbook.sources.scratch import materialize

_KEEP_AGGREGATES = {"smallest": F.min, "largest": F.max}


def lower_ascii(docs: DataFrame) -> DataFrame:
    """Lowercase only the ASCII letters in ``text``, replacing null with the empty string.

    Runs entirely in the JVM, because a task that streams full texts to a Python worker and back can stall.
    """
    text = text_or_empty()
    # Spark's lower() also changes non-ASCII letters, and translate() does a map lookup per character.
    runs = F.regexp_extract_all(text, F.lit(r"\p{ASCII}+|\P{ASCII}+"), 0)
    lowered_by_run = F.array_join(
        F.transform(
            runs, lambda run: F.when(F.ascii(run) < 128, F.lower(run)).otherwise(run)
        ),
        "",
    )
    # Fallback for invalid UTF-8, where a regex would turn every invalid byte into the same character.
    lowered_by_letter = reduce(
        lambda acc, letter: F.replace(acc, F.lit(letter), F.lit(letter.lower())),
        ascii_uppercase,
        text,
    )
    return docs.withColumn(
        "text",
        F.when(F.is_valid_utf8(text), lowered_by_run).otherwise(lowered_by_letter),
    )


def flag_exact_duplicates(
    docs: DataFrame,
    keep: str = "smallest",
    hash_of: Callable[[Column], Column] = content_hash,
    with_text: bool = True,
    normalize: Callable[[DataFrame], DataFrame] = lambda docs: docs,
) -> DataFrame:
    """Add ``keep_id`` (the ``smallest`` or ``largest`` id with the same text), ``group_size`` and ``kept``.

    Rows are grouped by hash alone. Only texts that share a hash are re-read and shuffled for a byte
    comparison, and each task deduplicates them before the shuffle. Texts with hash collisions are joined
    on their bytes instead, so ``hash_of`` affects performance but never the result. Set ``with_text`` to
    false to omit ``text`` from the result, which avoids reading and hashing every text again.
    ``normalize``, such as :func:`lower_ascii`, must be a row-wise transformation that preserves ids. It is
    equivalent to normalizing beforehand, but only the re-read texts are normalized twice.

    A null text equals the empty string, and texts of any length are compared in full. Duplicate rows are
    all counted and get the same result. A row with a null id is kept only if every id in its group is null.
    Other columns pass through unless an added column has the same name. Empty input gives empty output.
    """
    if keep not in _KEEP_AGGREGATES:
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    content = text_or_empty().cast("binary")
    columns = [
        F.struct("*").alias("row"),
        doc_id(),
        content.alias("content"),
        hash_of(content).alias("hash"),
    ]

    def normalize_and_hash(df: DataFrame) -> DataFrame:
        projected = normalize(df).select(*columns)
        return (
            projected
            if with_text
            else projected.withColumn("row", F.col("row").dropFields("text"))
        )

    def aggregate_groups(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            _KEEP_AGGREGATES[keep]("doc_id").alias("keep_id"),
            F.count("*").alias("group_size"),
        )

    rows = normalize_and_hash(docs).drop("content")
    hashed = materialize(rows.drop("row") if with_text else rows)
    duplicate_groups = materialize(
        aggregate_groups(hashed, "hash").filter("group_size > 1")
    )
    join_groups = partial(
        lookup,
        table=duplicate_groups,
        keys=["hash"],
        spread_by=["doc_id"],
        counts="group_size",
    )
    candidate_ids = materialize(join_groups(hashed, how="inner").select("doc_id"))
    candidate_docs, _ = split_by_key_membership(
        docs.select(F.struct("*").alias("row"), doc_id()), candidate_ids, ["doc_id"]
    )
    candidates = normalize_and_hash(candidate_docs.select("row.*"))
    collisions = materialize(
        candidates.select("hash", "content")
        .distinct()
        .groupBy("hash")
        .count()
        .filter("count > 1")
    )

    flagged = join_groups(rows if with_text else hashed)
    if not collisions.isEmpty():
        colliding_rows = materialize(
            lookup(
                candidates,
                collisions,
                ["hash"],
                spread_by=["doc_id"],
                how="inner",
                source=hashed,
            )
        )
        content_groups = materialize(
            aggregate_groups(colliding_rows, "hash", "content")
        )
        resolved_rows = lookup(
            colliding_rows, content_groups, ["hash", "content"], spread_by=["doc_id"]
        )
        non_colliding_rows = lookup(
            flagged, collisions, ["hash"], spread_by=["doc_id"], source=hashed
        ).filter("count IS NULL")
        flagged = non_colliding_rows.unionByName(resolved_rows.drop("content"))

    flagged = flagged.withColumn("keep_id", F.coalesce("keep_id", "doc_id")).fillna(
        {"group_size": 1}
    )
    passthrough_names = (
        rows.select("row.*").drop("keep_id", "group_size", "kept").columns
    )
    passthrough_columns = [F.col("row")[name].alias(name) for name in passthrough_names]
    return flagged.select(
        *passthrough_columns,
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
    )


def drop_exact_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """Return exactly one full row per distinct text, from those :func:`flag_exact_duplicates` marks ``kept``."""
    flagged = flag_exact_duplicates(
        docs.select(doc_id(), "text", text_version_hash().alias("version")),
        keep,
        with_text=False,
    )
    return select_documents(docs, flagged.filter("kept"))
