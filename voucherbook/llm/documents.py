"""Reader for the documents table, and column expressions shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voucherbook.functions.columns import ColumnOrName
from voucherbook.operators.keyed import top_n_per_key


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents.parquet``: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to bigint."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def valid_utf8_text() -> Column:
    """Return :func:`text_or_empty` with invalid UTF-8 replaced by U+FFFD, as Python strings require."""
    return F.make_valid_utf8(text_or_empty())


def text_version_hash() -> Column:
    """Return a hash that distinguishes rows with the same ``doc_id`` but different text."""
    return F.xxhash64(text_or_empty())


def split_into_words(text: ColumnOrName) -> Column:
    """Split a text on ASCII whitespace, dropping empty tokens."""
    return F.array_remove(F.split(text, r"\s"), "")


def content_hash(content: ColumnOrName) -> Column:
    """Return the first 128 bits of the SHA-256 of a string or binary value."""
    return F.substring(F.unhex(F.sha2(content, 256)), 1, 16)


def null_safe_key(*columns: ColumnOrName) -> Column:
    """Combine named columns into a single null-safe join ``key``.

    The key is a string because Spark adds a shuffle when joining structs whose fields differ in nullability.
    """
    return F.to_json(F.struct(*columns)).alias("key")


def deduplicate_by_key(df: DataFrame) -> DataFrame:
    """Keep one ``row`` struct per ``key``, chosen by hash so that the result is deterministic."""
    return top_n_per_key(
        df, ["key"], [F.xxhash64(F.col("row").cast("string"))], 1
    ).select("key", "row")


def select_documents(docs: DataFrame, selection: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` for each ``doc_id`` and :func:`text_version_hash` in ``selection``."""
    keyed_docs = docs.select(
        null_safe_key(doc_id(), text_version_hash().alias("version")),
        F.struct("*").alias("row"),
    )
    selected_keys = selection.select(null_safe_key("doc_id", "version")).distinct()
    return (
        deduplicate_by_key(keyed_docs)
        .join(selected_keys, "key", "left_semi")
        .select("row.*")
    )
