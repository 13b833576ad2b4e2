"""Build a tokenised training mix from raw documents: filter, remove exact and near duplicates, mix and encode.

Each stage takes a session, the previous stage's output, and the data directory. All but the last
preserve their input columns, including any extra ones. See the operators' docstrings for how nulls
and duplicate rows are handled; empty input produces empty output at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voucherbook.llm.bpe import encode
from voucherbook.llm.documents import read_documents
from voucherbook.llm.exact_dedup import drop_exact_duplicates
from voucherbook.llm.near_dedup import SimilarityConfig, drop_near_duplicates
from voucherbook.llm.quality_rules import drop_low_quality
from voucherbook.llm.queries import standard_mix
from voucherbook.llm.vocabulary import Vocabulary
from voucherbook.sources.scratch import scratch_path, scratch_scope


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, repetitive, or an outlier for its language."""
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the smallest id. Null and empty texts compare equal."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per cluster (five-word shingles, Jaccard >= 0.8). Texts with no words are kept."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows by source, emitting each zero to three times. Texts with no words are never sampled."""
    return standard_mix(docs).whole_documents(docs)


def bpe_encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``n_tokens`` per row, including duplicates. Null text has no tokens."""
    return encode(docs, Vocabulary(spark)).withColumn(
        "n_tokens", F.size("token_ids").cast("bigint")
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mix_sources", mix_sources),
    ("bpe_encode", bpe_encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
