"""Vectorized word splitting and hashing for batches of texts, without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from voucherbook.llm.batches import lengths_to_offsets, concat_ranges

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_FACTOR = 0xBF58476D1CE4E5B9
_SECOND_FACTOR = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = values ^ (values >> 30)
    values *= _FIRST_FACTOR
    values ^= values >> 27
    values *= _SECOND_FACTOR
    values ^= values >> 31
    return values


def random_uint64(count: int, seed: int) -> np.ndarray:
    """Generate pseudo-random 64-bit integers that are reproducible across machines and NumPy versions."""
    return mix64(
        (np.arange(1, count + 1, dtype=np.uint64) + (seed << 32) % 2**64) * _GOLDEN
    )


def sliding_reduce(
    values: np.ndarray,
    size: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``size`` values in log(size) steps. The combined ranges may overlap."""
    span = 1
    while span < size:
        step = min(span, size - span)
        values = combine(values[:-step], values[step:])
        span += step
    return values


def ngram_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash the n-gram of ``size`` words starting at each index."""
    return sliding_reduce(
        word_hashes, size, lambda left, right: mix64(left * _GOLDEN + right)
    )


class WordIndex:
    """Byte offsets of the words in a text column, indexed consecutively across texts. A null text has no words.

    Word ``w`` is ``data[starts[w]:ends[w]]``. Text ``t`` starts at ``text_starts[t]`` and contains
    ``counts[t]`` words, beginning with word ``firsts[t]``.
    """

    def __init__(self, texts: pa.Array):
        # A space after each text stops words from spanning texts, and trailing padding allows 8-byte reads.
        delimited = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b" "
        )
        self.text_starts = lengths_to_offsets(pc.binary_length(delimited).to_numpy())
        self.data = np.full(self.text_starts[-1] + 8, 0x20, np.uint8)
        self.data[:-8] = np.frombuffer(
            delimited.buffers()[2], np.uint8, self.text_starts[-1]
        )

        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        word_offsets = np.searchsorted(self.starts, self.text_starts)
        self.firsts = word_offsets[:-1]
        self.counts = np.diff(word_offsets)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word: the sum of the position-dependent hashes of its 8-byte chunks."""
        lengths = self.ends - self.starts
        chunk_counts = (lengths + 7) >> 3
        chunk_offsets = lengths_to_offsets(chunk_counts)
        offset_in_word = 8 * (
            np.arange(chunk_offsets[-1]) - np.repeat(chunk_offsets[:-1], chunk_counts)
        )
        bytes_left = np.repeat(lengths, chunk_counts) - offset_in_word
        unaligned_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        values = (
            unaligned_view[np.repeat(self.starts, chunk_counts) + offset_in_word]
            & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
        )
        prefix_sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            mix64(mix64(values ^ random_uint64(1, seed)) + bytes_left.view(np.uint64)),
            out=prefix_sums[1:],
        )
        return np.diff(prefix_sums[chunk_offsets])

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every window of ``size`` words within a single text."""
        window_counts = np.maximum(self.counts - size + 1, 0)
        return np.repeat(np.arange(len(window_counts)), window_counts), concat_ranges(
            self.firsts, window_counts
        )
