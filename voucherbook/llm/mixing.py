"""Mix sources by target weight into shards that together behave like one global shuffle.

Each source is read as a stream: its documents in random order, repeated until the source's target is
met, and split into blocks of equal word count. A binary tree over the shards allocates each source's exact
number of blocks by multivariate hypergeometric sampling, which matches the distribution of a uniform
shuffle of all blocks. Each shard traverses its own path down that tree, takes its share of each source's
permuted blocks and shuffles them. No step needs all the blocks, and only the seed is shared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voucherbook.llm.batches import map_partitions
from voucherbook.llm.documents import (
    doc_id,
    deduplicate_by_key,
    null_safe_key,
    text_or_empty,
    text_version_hash,
    split_into_words,
)
from voucherbook.llm.words import random_uint64, mix64
from voucherbook.operators.lookup import lookup
from voucherbook.operators.ordered import (
    POSITION,
    RunningAggregate,
    with_row_number,
    with_running_aggregates,
)
from voucherbook.sources.scratch import materialize

Source = str | None

# Maximum number of quotas the tree allocates. Extra sources share a band, whose blocks are permuted together;
# a uniform sample from a band is also hypergeometric in its sources, so the mix has the same distribution.
_NUM_BANDS = 1024


def compute_capped_targets(
    sources: DataFrame, total_words: int | None, max_epochs: int
) -> DataFrame:
    """Add each source's ``target``: its share of ``total_words`` in proportion to ``weight``.

    ``total_words`` defaults to the sum of ``source_size``. Targets are capped at ``max_epochs`` times the
    source's size, and the excess is redistributed until no target exceeds its cap. A source whose weight
    is null, non-positive or non-finite gets a target of 0.
    """
    raw_weight = F.col("weight").cast("double")
    size = F.col("source_size")
    weight = F.when((raw_weight > 0) & (raw_weight < math.inf), raw_weight)
    cap = max_epochs * size
    is_capped, prev_num_capped = F.lit(False), -1
    while True:
        aggregates = (
            F.sum(size),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
            F.count_if(is_capped),
        )
        corpus_words, capped_words, remaining_weight, num_capped = sources.agg(
            *aggregates
        ).first()
        remaining_words = (
            (corpus_words or 0) if total_words is None else total_words
        ) - (capped_words or 0)
        share = (
            weight * remaining_words / remaining_weight
            if remaining_weight
            else weight * math.inf
        )
        if num_capped <= prev_num_capped:
            return sources.withColumn(
                "target", F.when(weight.isNull(), 0.0).otherwise(F.least(share, cap))
            )
        is_capped = share > cap
        prev_num_capped = num_capped


def sample_hypergeometric(
    rng: np.random.Generator, counts: np.ndarray, sample_size: int
) -> np.ndarray:
    """Return the count per category in a sample of ``sample_size`` items drawn without replacement.

    NumPy's sampler is limited to a billion items. This one takes a Bernoulli sample and then corrects the
    surplus or shortfall uniformly at random; by symmetry, every subset remains equally likely.
    """
    sampled = rng.binomial(counts, sample_size / max(counts.sum(), 1))
    surplus = sampled.sum() - sample_size
    pool = sampled if surplus > 0 else counts - sampled
    adjusted_categories = np.searchsorted(
        np.cumsum(pool),
        rng.choice(pool.sum(), abs(surplus), replace=False),
        side="right",
    )
    return sampled - np.sign(surplus) * np.bincount(
        adjusted_categories, minlength=len(counts)
    )


def compute_shard_allocation(
    quotas: np.ndarray, num_shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per source, the number of blocks allocated to earlier shards and to ``shard`` itself."""
    total_blocks = int(quotas.sum())
    offsets = np.zeros_like(quotas)
    low = 0
    high = num_shards
    while high - low > 1:
        middle = (low + high) // 2
        left_capacity = (
            total_blocks * middle // num_shards - total_blocks * low // num_shards
        )
        left_quotas = sample_hypergeometric(
            np.random.default_rng([seed, low, high]), quotas, left_capacity
        )
        if shard < middle:
            quotas, high = left_quotas, middle
        else:
            quotas = quotas - left_quotas
            offsets = offsets + left_quotas
            low = middle
    return offsets, quotas


def permute(indices: np.ndarray, size: int, seed: int) -> np.ndarray:
    """Return the values at ``indices`` of a pseudo-random permutation of ``range(size)``, without building it.

    Uses a Feistel network over the next power of four, with cycle walking for out-of-range values.
    """
    half_bits = (max(size - 1, 1).bit_length() + 1) // 2
    mask = (1 << half_bits) - 1
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left = values[pending] >> half_bits
        right = values[pending] & mask
        for round_key in random_uint64(4, seed):
            left, right = right, left ^ (mix64(right ^ round_key) & mask)
        values[pending] = left << half_bits | right
        pending = pending[values[pending] >= size]
    return values.astype(np.int64)


def _identity_columns() -> list[Column]:
    return [
        doc_id(),
        text_version_hash().alias("version"),
        F.col("source").cast("string").alias("source"),
    ]


@dataclass(frozen=True)
class Mix:
    """The result of mixing a corpus.

    ``documents`` has one row per input row: ``doc_id``, ``source``, ``size``, ``source_size``, the source's
    ``target`` and the number of words ``taken``. ``segments`` describes the output: each row places ``n_words``
    words of ``doc_id``, starting at ``first_word``, at ``offset`` in the block at ``position`` of ``shard``.
    """

    documents: DataFrame
    segments: DataFrame

    def whole_documents(self, docs: DataFrame) -> DataFrame:
        """Return the full rows of ``docs``, once for each time the mix includes a document's first word.

        Rows are returned in mix order. A source's last document is included whole, even if it exceeds the target.
        """
        keyed_docs = docs.select(
            null_safe_key(*_identity_columns()), F.struct("*").alias("row")
        )
        first_segments = self.segments.filter("first_word = 0").withColumn(
            "key", null_safe_key("doc_id", "version", "source")
        )
        sampled_docs = deduplicate_by_key(keyed_docs).join(first_segments, "key")
        return (
            sampled_docs.repartition("shard")
            .sortWithinPartitions("shard", "position", "offset")
            .select("row.*")
        )


class Corpus:
    """Documents with a ``source``, sized by word count and randomly ordered for mixing.

    ``sources`` is an arbitrarily large DataFrame with each ``source``, its ``source_size`` and its ``number``,
    a zero-based index in code point order with nulls last.

    A null source is treated as a separate source. A text that is null or has no words has size 0 and is never
    sampled; a long one spans multiple blocks. Duplicate rows and rows with a null id are ordinary documents.
    Other columns are ignored, and empty input gives an empty mix. The same rows and ``seed`` give the same mix.
    """

    def __init__(self, docs: DataFrame, seed: int = 0):
        size = F.size(split_into_words(text_or_empty())).cast("bigint").alias("size")
        doc_sizes = materialize(docs.select(*_identity_columns(), size))
        source_sizes = doc_sizes.groupBy("source").agg(
            F.sum("size").alias("source_size")
        )
        numbered_sources = with_row_number(source_sizes, [F.asc_nulls_last("source")])
        self.sources = numbered_sources.select(
            "source", "source_size", (F.col(POSITION) - 1).alias("number")
        )
        self._seed = seed

        sort_keys = [
            "source",
            F.xxhash64("doc_id", "version", F.lit(seed)),
            "doc_id",
            "version",
        ]
        running_totals = with_running_aggregates(
            with_row_number(doc_sizes, sort_keys),
            ["source"],
            {"end": RunningAggregate(F.sum, F.col("size"))},
        )
        self._stream = materialize(
            running_totals.withColumn("start", F.col("end") - F.col("size")).drop("end")
        )

    def mix(
        self,
        weights: Mapping[Source, float] | Column,
        total_words: int | None = None,
        max_epochs: int = 3,
        block_words: int = 2048,
        shard_blocks: int = 256,
    ) -> Mix:
        """Sample ``total_words`` words (by default the corpus size) in proportion to ``weights``.

        ``weights`` is a mapping by source or an expression over the columns of ``sources``, such as
        ``F.pow("source_size", 0.3)``. Each source contributes its target rounded to a whole word, and no document
        contributes more than ``max_epochs`` times its size. Shards hold up to ``shard_blocks`` blocks and differ
        in size by at most one block.
        """
        preceding_window = (
            Window.partitionBy("band")
            .orderBy("number")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        source_plans = materialize(
            compute_capped_targets(self._weighed(weights), total_words, max_epochs)
            .withColumns(
                {
                    "words": F.rint("target").cast("bigint"),
                    "band": F.col("number") % _NUM_BANDS,
                }
            )
            .withColumn(
                "quota", F.expr(f"(words + {block_words - 1}) div {block_words}")
            )
            .withColumn(
                "first_block",
                F.coalesce(F.sum("quota").over(preceding_window), F.lit(0)),
            )
            .select(
                null_safe_key("source"),
                "source_size",
                "target",
                "words",
                "band",
                "quota",
                "first_block",
            )
        )
        planned_docs = lookup(
            self._stream.withColumn("key", null_safe_key("source")),
            source_plans,
            ["key"],
            spread_by=[POSITION],
        )
        quotas = np.array(
            [
                quota
                for _, quota in sorted(
                    source_plans.groupBy("band").sum("quota").collect()
                )
            ],
            np.int64,
        )

        assigned_segments = _split_into_blocks(planned_docs, block_words).join(
            self._deal(quotas, shard_blocks), ["band", "block"]
        )
        segments = materialize(assigned_segments.drop("band", "block"))
        sampled_word_counts = segments.groupBy(POSITION).agg(
            F.sum("n_words").alias("taken")
        )
        documents = planned_docs.join(sampled_word_counts, POSITION, "left").select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
        )
        return Mix(documents, segments.drop(POSITION))

    def _weighed(self, weights: Mapping[Source, float] | Column) -> DataFrame:
        """Return ``sources`` with a ``weight`` column, which is null for sources missing from ``weights``."""
        if isinstance(weights, Column):
            return self.sources.withColumn("weight", weights)
        weights_table = pa.table(
            {
                "listed": pa.array(weights, pa.string()),
                "weight": np.fromiter(weights.values(), float),
            }
        )
        weights_df = self.sources.sparkSession.createDataFrame(weights_table)
        return self.sources.join(
            weights_df, F.col("source").eqNullSafe(F.col("listed")), "left"
        )

    def _deal(self, quotas: np.ndarray, shard_blocks: int) -> DataFrame:
        """Assign a ``shard`` and ``position`` to every ``block`` of each ``band``."""
        num_shards = math.ceil(Fraction(int(quotas.sum()), shard_blocks))
        seed = self._seed

        def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
            for shard in (
                shard for batch in batches for shard in batch["id"].to_pylist()
            ):
                offsets, block_counts = compute_shard_allocation(
                    quotas, num_shards, shard, seed
                )
                blocks = [
                    permute(
                        offsets[band] + np.arange(block_counts[band]),
                        int(quotas[band]),
                        seed + band,
                    )
                    for band in np.flatnonzero(block_counts).tolist()
                ]
                positions = np.random.default_rng([seed, shard, shard + 1]).permutation(
                    block_counts.sum()
                )
                bands = np.repeat(np.arange(len(block_counts)), block_counts)
                yield bands, np.concatenate(blocks), np.full(
                    len(bands), shard
                ), positions

        # Materialize the result, or the planner estimates it to be as small as the list of shard ids.
        shard_ids = self._stream.sparkSession.range(num_shards)
        return materialize(
            map_partitions(
                shard_ids,
                assign_blocks,
                "band long, block long, shard long, position long",
            )
        )


def _split_into_blocks(planned_docs: DataFrame, block_words: int) -> DataFrame:
    """Return one row for each block of its source's stream that a document overlaps, across all epochs."""
    epochs = F.sequence(F.lit(0), F.expr("(words - start - 1) div source_size"))
    doc_begin = F.col("start") + F.col("epoch") * F.col("source_size")
    doc_epochs = (
        planned_docs.filter("size > 0 AND start < words")
        .withColumn("epoch", F.explode(epochs))
        .withColumns(
            {"begin": doc_begin, "end": F.least(doc_begin + F.col("size"), "words")}
        )
    )
    blocks = F.sequence(
        F.expr(f"begin div {block_words}"), F.expr(f"(end - 1) div {block_words}")
    )
    block_begin = F.col("block") * block_words
    segment_begin = F.greatest("begin", block_begin)
    segment_end = F.least("end", block_begin + block_words)
    return doc_epochs.withColumn("block", F.explode(blocks)).select(
        *(POSITION, "doc_id", "version", "source", "band"),
        (F.col("first_block") + F.col("block")).alias("block"),
        (segment_begin - block_begin).alias("offset"),
        (segment_begin - F.col("begin")).alias("first_word"),
        (segment_end - segment_begin).alias("n_words"),
    )
