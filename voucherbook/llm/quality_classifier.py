"""Document quality classifier with host and path priors, using hierarchical empirical Bayes.

A logistic regression maps a text's surface features to a log likelihood ratio (the evidence). Its
predicted probabilities, or the labels where available, are then summed per host and per path. Each host's
rate is shrunk towards the global rate and each path's towards its host's, with the shrinkage strength
estimated from the variance between hosts and between paths. The path's rate is the prior that the evidence
updates. Priors are leave-one-out, so a document's own label or evidence is not counted twice.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voucherbook.functions.columns import ColumnOrName
from voucherbook.llm.batches import (
    to_list_array,
    map_texts,
    lengths_to_offsets,
    run_starts,
)
from voucherbook.llm.documents import doc_id, text_or_empty
from voucherbook.llm.words import WordIndex, ngram_hashes
from voucherbook.operators.lookup import lookup
from voucherbook.sources.scratch import materialize

_BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b"aeiouAEIOU",
    b"\n",
    b".?",
    b",;:",
    b"!",
    b"|",
    b"#$%&*+<=>@\\^_`{}~[]",
    bytes(range(128, 256)),
)
_NUM_FEATURES = len(_BYTE_CLASSES) + 8
_FEATURES_SCHEMA = (
    "doc_id long, host string, path string, has_words boolean, features array<float>"
)
# Bounds on the prior strength: the weight of a parent's rate in its child's posterior, in documents.
_MIN_STRENGTH, _MAX_STRENGTH = 1.0, 1e6


def url_host(url: ColumnOrName) -> Column:
    """Return the lowercase host of a URL without a leading "www.", or null if it has no host."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def url_section(url: ColumnOrName) -> Column:
    """Return the first directory of a URL's path, or an empty string for a top-level page."""
    return F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)


def extract_text_features(words: WordIndex) -> np.ndarray:
    """Return one feature row per text: byte class ratios, short, long and repeated word ratios, and length."""
    hashes = words.hashes()
    lengths = words.ends - words.starts
    offsets = lengths_to_offsets(words.counts)
    trigrams = ngram_hashes(hashes, 3)
    is_in_class = np.array(
        [[byte in byte_class for byte_class in _BYTE_CLASSES] for byte in range(256)],
        float,
    )
    features = np.zeros((len(words.counts), _NUM_FEATURES))
    for i in np.flatnonzero(words.counts):
        text_bytes = words.data[words.text_starts[i] : words.text_starts[i + 1] - 1]
        start, count = offsets[i], words.counts[i]
        word_hashes = hashes[start : start + count]
        word_lengths = lengths[start : start + count]
        sorted_trigrams = np.sort(trigrams[start : start + max(count - 2, 0)])
        word_stats = (
            np.count_nonzero(word_lengths <= 3),
            np.count_nonzero(word_lengths >= 16),
            np.count_nonzero(word_hashes[1:] == word_hashes[:-1]),
            count - len(run_starts(np.sort(word_hashes))),
            len(sorted_trigrams) - len(run_starts(sorted_trigrams)),
        )
        # The square root transform stabilises the variance across small and large ratios.
        ratios = np.append(
            np.bincount(text_bytes, minlength=256) @ is_in_class / len(text_bytes),
            np.divide(word_stats, count),
        )
        features[i] = (
            *np.sqrt(ratios),
            math.log(count),
            1 / count,
            math.log(len(text_bytes) / count),
        )
    return features


def _featurise(batch: pa.RecordBatch) -> Sequence:
    words = WordIndex(batch["text"])
    features = to_list_array(
        extract_text_features(words).astype(np.float32).ravel(),
        np.full(len(batch), _NUM_FEATURES),
    )
    return batch["doc_id"], batch["host"], batch["path"], words.counts > 0, features


@dataclass(frozen=True)
class TextModel:
    """A linear model over text features, with the log odds of the positive class in its training labels."""

    weights: np.ndarray
    intercept: float
    prior_log_odds: float

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, ridge: float = 1.0
    ) -> TextModel:
        """Fit a ridge logistic regression by Newton's method. With fewer than two classes, all weights are zero."""
        prior_log_odds = math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        if len(np.unique(labels)) < 2:
            return cls(np.zeros(_NUM_FEATURES), prior_log_odds, prior_log_odds)
        mean = features.mean(axis=0)
        scale = features.std(axis=0) + 1e-2
        design = np.column_stack([(features - mean) / scale, np.ones(len(labels))])
        beta = np.zeros(_NUM_FEATURES + 1)
        for _ in range(100):
            predicted = (1 + np.tanh(design @ beta / 2)) / 2
            hessian = (
                design.T * (predicted * (1 - predicted))
            ) @ design + ridge * np.eye(len(beta))
            step = np.linalg.solve(
                hessian, design.T @ (labels - predicted) - ridge * beta
            )
            beta += step / max(1.0, np.abs(step).max())
            if np.abs(step).max() < 1e-8:
                break
        weights = beta[:-1] / scale
        return cls(weights, float(beta[-1] - weights @ mean), prior_log_odds)

    def evidence(self, features: Column) -> Column:
        """Return the log likelihood ratio of the features for high-quality versus low-quality documents."""
        terms = (
            features[i].cast("double") * weight
            for i, weight in enumerate(self.weights.tolist())
        )
        return sum(terms, F.lit(self.intercept - self.prior_log_odds))


def _sigmoid(log_odds: Column) -> Column:
    return (1 + F.tanh(log_odds / 2)) / 2


def _fit_text_model(labelled: DataFrame, max_rows: int) -> TextModel:
    """Fit on the ``max_rows`` labelled texts with the smallest id hashes, a deterministic uniform sample."""
    training_rows = labelled.filter("label IS NOT NULL AND has_words")
    sample = (
        training_rows.orderBy(F.xxhash64("doc_id"), "features")
        .limit(max_rows)
        .select("features", "label")
        .toArrow()
    )
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_FEATURES)
    )
    return TextModel.fit(features.astype(float), sample["label"].to_numpy())


def _estimate_prior_strength(
    groups: DataFrame, parent_rate: Column, parent_size: Column
) -> float:
    """Estimate the parent rate's pseudo-count in a group's beta posterior, by the method of moments.

    Pearson's chi-squared statistic exceeds its expectation in proportion to the intra-group correlation.
    Each group is a subset of its parent, so its degrees of freedom are the fraction of the parent outside it.
    """
    size = F.col("size")
    dof = 1 - F.col("size") / parent_size
    chi_squared = F.try_divide(
        (F.col("good") - size * parent_rate) ** 2,
        size * parent_rate * (1 - parent_rate),
    )
    valid_groups = groups.filter(chi_squared.isNotNull())
    excess, scale = valid_groups.agg(
        F.sum(chi_squared - dof), F.sum((size - 1) * dof)
    ).first()
    if not scale or excess <= 0:
        return _MAX_STRENGTH
    return min(max(scale / excess - 1, _MIN_STRENGTH), _MAX_STRENGTH)


def _with_site_priors(scored: DataFrame) -> DataFrame:
    """Add ``host_quality`` and ``path_quality``, the leave-one-out posterior rates for each row's ``site``."""
    path_stats = materialize(
        scored.groupBy("site").agg(
            F.count("*").alias("size"), F.sum("outcome").alias("good")
        )
    )
    path_stats = path_stats.withColumn("host", F.struct("site.host"))
    host_stats = materialize(
        path_stats.groupBy("host").agg(
            F.sum("size").alias("size"), F.sum("good").alias("good")
        )
    )
    total_size, total_good = host_stats.agg(
        F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.sum("good"), F.lit(0.0))
    ).first()
    site_stats = materialize(
        lookup(
            path_stats,
            host_stats.toDF("host", "host_size", "host_good"),
            ["host"],
            spread_by=["site"],
        )
    )

    global_rate = (total_good + 1) / (total_size + 2)
    host_strength = _estimate_prior_strength(
        host_stats, F.lit(global_rate), F.lit(total_size)
    )
    path_strength = _estimate_prior_strength(
        site_stats, F.col("host_good") / F.col("host_size"), F.col("host_size")
    )

    def posterior_rate(
        good_col: str, size_col: str, parent_rate: Column, strength: float
    ) -> Column:
        return (F.col(good_col) - F.col("outcome") + strength * parent_rate) / (
            F.col(size_col) - 1 + strength
        )

    host_quality = posterior_rate(
        "host_good", "host_size", F.lit(global_rate), host_strength
    )
    priors = {
        "host_quality": host_quality,
        "path_quality": posterior_rate("good", "size", host_quality, path_strength),
    }
    return lookup(
        scored, site_stats, ["site"], spread_by=["doc_id"], counts="size"
    ).withColumns(priors)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    threshold: float = 0.5,
    max_training_rows: int = 50_000,
) -> DataFrame:
    """Score every row of ``docs``, given ``labels`` with a ``doc_id`` and a ``quality`` of 0 or 1.

    Returns ``doc_id``, the text model's ``text_score``, ``host_quality``, ``path_quality``, the combined
    probability ``quality_score``, and ``kept``, which is true if that is at least ``threshold``. The text
    model is fitted on a sample of at most ``max_training_rows``; host and path rates use all documents.

    Texts that are null or have no words score 0, and long texts are not truncated. A null host or path
    forms its own group. Labels other than 0 and 1 are ignored and conflicting labels are averaged; with no
    labels, the text model is uninformative. Duplicate rows and rows with a null id are each scored. Other
    columns are ignored. Empty input produces empty output.
    """
    site_columns = host.cast("string").alias("host"), path.cast("string").alias("path")
    texts = docs.select(doc_id(), *site_columns, text_or_empty().alias("text"))
    mean_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy(doc_id())
        .agg(F.avg("quality").alias("label"))
    )
    labelled = materialize(
        map_texts(texts, _featurise, _FEATURES_SCHEMA).join(
            mean_labels, "doc_id", "left"
        )
    )
    model = _fit_text_model(labelled, max_training_rows)

    evidence = F.when(F.col("has_words"), model.evidence(F.col("features"))).otherwise(
        -math.inf
    )
    scored = (
        labelled.select(
            "doc_id",
            "label",
            F.struct("host", "path").alias("site"),
            evidence.alias("evidence"),
        ).withColumn("text_score", _sigmoid(F.col("evidence") + model.prior_log_odds))
        # Round to multiples of 1/4096 so that floating-point sums are exact and independent of row order.
        .withColumn("outcome", F.round(F.coalesce("label", "text_score") * 4096) / 4096)
    )
    prior = F.least(F.greatest("path_quality", F.lit(1e-9)), F.lit(1 - 1e-9))
    score = _sigmoid(F.col("evidence") + F.log(prior / (1 - prior)))
    return _with_site_priors(scored).select(
        *("doc_id", "text_score", "host_quality", "path_quality"),
        score.alias("quality_score"),
        (score >= threshold).alias("kept"),
    )
