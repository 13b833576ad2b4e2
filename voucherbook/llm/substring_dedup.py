"""Remove passages that already occur in an earlier document, using a count-min sketch as a prefilter.

Nearly all windows in a corpus are unique, and shuffling them all would move several times the text size.
The first pass therefore only counts windows in a sketch, and the second groups the candidate duplicates
by a 128-bit fingerprint. The sketch never undercounts, so the prefilter has no false negatives.

The sketch keys each window by its *anchor* (minimizer): the minimum hash of its n-grams of half the window
length. Identical windows have the same anchor, as do most adjacent ones, so a run of a dozen windows needs
only one update and one lookup. This makes it cheap enough to query the sketch with a join at any scale.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucherbook.llm.batches import map_texts, concat_ranges, run_starts
from voucherbook.llm.count_min import CountMinSketch
from voucherbook.llm.documents import doc_id, text_version_hash
from voucherbook.llm.repeats import find_duplicate_entries
from voucherbook.llm.words import WordIndex, ngram_hashes, sliding_reduce
from voucherbook.sources.scratch import materialize

_DOCUMENT_KEY = ["doc_id", "version"]
_RUNS_SCHEMA = "doc_id long, version long, start int, length int, anchor long"
_WINDOW_DTYPE = np.dtype(
    [
        ("high", "i8"),
        ("low", "i8"),
        ("doc_id", "i8"),
        ("version", "i8"),
        ("start", "i4"),
    ]
)
_RESULT_SCHEMA = "doc_id long, text string, n_words long, n_removed long, removed array<struct<start: int, end: int>>"


def _find_anchor_runs(batch: pa.RecordBatch, window: int) -> Sequence:
    """Return one row per run of consecutive windows with the same anchor."""
    words = WordIndex(batch["text"])
    ngram_size = (window + 1) // 2
    row, first_word = words.windows(window)
    anchors = sliding_reduce(
        ngram_hashes(words.hashes(), ngram_size), window - ngram_size + 1, np.minimum
    )[first_word]
    starts = run_starts(row, anchors)
    row = row[starts]
    return (
        *(batch[name].take(row) for name in _DOCUMENT_KEY),
        first_word[starts] - words.firsts[row],
        np.diff(starts, append=len(anchors)),
        anchors[starts].view(np.int64),
    )


def _fingerprint_windows(batch: pa.RecordBatch, window: int) -> np.ndarray:
    """Return one fingerprint entry per window in each row's candidate ``runs``."""
    words = WordIndex(batch["text"])
    runs = batch["runs"].flatten()
    lengths = runs.field("length").to_numpy()
    row = np.repeat(pc.list_parent_indices(batch["runs"]).to_numpy(), lengths)
    entries = np.empty(len(row), _WINDOW_DTYPE)
    entries["start"] = concat_ranges(runs.field("start").to_numpy(), lengths)
    for name in _DOCUMENT_KEY:
        entries[name] = batch[name].take(row).to_numpy()
    for seed, name in enumerate(("high", "low"), 1):
        entries[name] = ngram_hashes(words.hashes(seed), window)[
            words.firsts[row] + entries["start"]
        ].view(np.int64)
    return entries


def _remove_windows(batch: pa.RecordBatch, window: int) -> Sequence:
    """Remove from each text the windows that begin at the sorted word positions in ``starts``."""
    words = WordIndex(batch["text"])
    texts = batch["text"].cast(pa.binary()).to_pylist()
    n_removed = np.zeros(len(batch), np.int64)
    removed = [[] for _ in texts]
    for row in np.flatnonzero(batch["starts"].is_valid()):
        starts = batch["starts"][row].values.to_numpy()
        gaps = np.flatnonzero(np.diff(starts) > window)
        begins, ends = starts[np.r_[0, gaps + 1]], starts[np.r_[gaps, -1]] + window
        word_offsets = (
            words.starts[words.firsts[row] :][: words.counts[row]]
            - words.text_starts[row]
        )
        offsets = np.append(word_offsets, len(texts[row]))
        texts[row] = b"".join(
            texts[row][a:b]
            for a, b in zip([0, *offsets[ends]], [*offsets[begins], None])
        )
        n_removed[row], removed[row] = (ends - begins).sum(), list(
            zip(begins.tolist(), ends.tolist())
        )
    return (
        batch["doc_id"],
        pa.array(texts, pa.binary()).view(pa.string()),
        words.counts,
        n_removed,
        removed,
    )


def _find_candidate_runs(texts: DataFrame, window: int) -> DataFrame:
    """Return each document's ``runs`` that the sketch flags as possible duplicates, and their total ``windows``."""
    runs = materialize(
        map_texts(
            texts.filter("doc_id IS NOT NULL"),
            partial(_find_anchor_runs, window=window),
            _RUNS_SCHEMA,
        )
    )
    sketch = CountMinSketch.of(runs, "anchor", runs.count())
    candidate_runs = sketch.with_estimate(runs, "anchor", spread_by=["doc_id"]).filter(
        "estimate > 1"
    )
    per_document = candidate_runs.groupBy(*_DOCUMENT_KEY).agg(
        F.sort_array(F.collect_set(F.struct("start", "length"))).alias("runs"),
        F.sum("length").alias("windows"),
    )
    return materialize(per_document)


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs under a smaller ``doc_id``.

    Returns one row per input row: ``doc_id``, the remaining ``text``, the original ``n_words``,
    ``n_removed``, and the ``removed`` ranges of word positions (zero-based, end exclusive). Each word is
    removed with its trailing whitespace; the rest of the text is unchanged. Windows are matched against
    the original input, and repeats within a single document are kept.

    Null, empty and shorter-than-window texts are returned unchanged; long texts are not truncated. Rows
    with the same id are not deduplicated against each other, and rows with a null id are left unchanged
    and excluded from matching. Other columns are ignored, and empty input gives empty output.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    texts = docs.select(
        doc_id(), text_version_hash().alias("version"), F.col("text").cast("string")
    )
    candidate_runs = _find_candidate_runs(texts, window)
    expected_entries = candidate_runs.agg(F.sum("windows")).first()[0] or 0

    # Both joins keep all texts, so that Spark shuffles them once and reuses the exchange.
    candidates = (
        texts.join(candidate_runs, _DOCUMENT_KEY, "left")
        .select(
            *_DOCUMENT_KEY,
            F.when(F.col("runs").isNotNull(), F.col("text")).alias("text"),
            "runs",
        )
        .sortWithinPartitions(*_DOCUMENT_KEY)
    )
    fingerprint_fn = partial(_fingerprint_windows, window=window)
    duplicates = find_duplicate_entries(
        candidates,
        fingerprint_fn,
        _WINDOW_DTYPE,
        ["high", "low"],
        expected_entries,
        with_first=False,
    )
    removals = duplicates.groupBy(*_DOCUMENT_KEY).agg(
        F.sort_array(F.collect_set("start")).alias("starts")
    )
    return map_texts(
        texts.join(removals, _DOCUMENT_KEY, "left"),
        partial(_remove_windows, window=window),
        _RESULT_SCHEMA,
    )
