"""Queries that run each operator on a data directory's ``documents`` table, returning one row per document.

Texts, token ids and spans are reported as SHA-256 digests, so that runs can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voucherbook.llm import bpe, pii
from voucherbook.llm.documents import read_documents, text_or_empty, split_into_words
from voucherbook.llm.exact_dedup import flag_exact_duplicates, lower_ascii
from voucherbook.llm.mixing import Corpus, Mix
from voucherbook.llm.near_dedup import SimilarityConfig, flag_near_duplicates
from voucherbook.llm.quality_classifier import score_quality
from voucherbook.llm.quality_rules import evaluate_documents
from voucherbook.llm.sharding import assign_shards
from voucherbook.llm.substring_dedup import remove_repeated_passages
from voucherbook.llm.token_counts import apply_edits, count_tokens
from voucherbook.llm.vocabulary import Vocabulary


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages that also occur in a document with a smaller id, and summarise the remaining text."""
    cleaned = remove_repeated_passages(read_documents(spark, data_dir), window=50)
    digest = F.sha2(F.concat_ws(" ", split_into_words(text_or_empty())), 256)
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag exact duplicates, ignoring ASCII case and keeping the largest id in each group."""
    flagged = flag_exact_duplicates(
        read_documents(spark, data_dir).select("doc_id", "text"),
        keep="largest",
        with_text=False,
        normalize=lambda docs: lower_ascii(docs).withColumn(
            "text_sha256", F.sha2(text_or_empty(), 256)
        ),
    )
    return flagged.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's token count and digests of its token ids and decoded bytes."""
    vocabulary = Vocabulary(spark)
    return bpe.decode(
        bpe.encode(read_documents(spark, data_dir), vocabulary), vocabulary
    ).select(
        "doc_id",
        (F.length("packed_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's token count before and after PII redaction."""
    vocabulary = Vocabulary(spark)
    texts = read_documents(spark, data_dir).select("doc_id", "text")
    with_counts = count_tokens(pii.detect_pii(texts), vocabulary).withColumn(
        "before", F.col("n_tokens")
    )
    return apply_edits(with_counts, pii.build_redaction_edits(), vocabulary).select(
        "doc_id",
        F.col("before").alias("n_tokens"),
        F.size("pii").cast("bigint").alias("n_edits"),
        F.col("n_tokens").alias("n_tokens_redacted"),
        "reencoded_chars",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each text's unobfuscated PII, plus all spans including obfuscated ones."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(plain_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    plain_spans = F.filter("pii", lambda span: ~span.disguised)
    return pii.detect_pii(read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, pii.PII_KINDS),
        F.sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(F.col("pii")).alias("spans"),
        (F.size("pii") - F.size(plain_spans)).cast("bigint").alias("n_disguised"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of nearly equal byte size; identical texts go to the same shard."""
    checksum = F.crc32(text_or_empty().cast("binary")).alias("text_crc32")
    return assign_shards(
        read_documents(spark, data_dir), shards=8, carry=[checksum]
    ).select(
        *("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot"),
        # Null because only key-based sharding can predict a document's shard after a shard is added.
        F.lit(None).cast("int").alias("grown_shard"),
    )


def standard_mix(docs: DataFrame) -> Mix:
    """Build a mix with the corpus's total word count, source weights cycling 1, 2, 3, and at most three epochs."""
    return Corpus(docs).mix(F.col("number") % 3 + 1, max_epochs=3)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that :func:`standard_mix` takes from each document."""
    documents = standard_mix(read_documents(spark, data_dir)).documents
    return documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. The table has no URLs, so ``source`` and ``lang`` serve as host and path."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return score_quality(
        read_documents(spark, data_dir),
        labels,
        host=F.col("source"),
        path=F.col("lang"),
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag near duplicates with a word-bigram Jaccard similarity of at least 0.8, keeping each group's smallest id."""
    return flag_near_duplicates(
        read_documents(spark, data_dir),
        SimilarityConfig(shingle_words=2, threshold=0.8),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, distances from its language reference, and whether it is kept."""
    return evaluate_documents(read_documents(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "reason", "char_distance", "word_distance"),
    )
