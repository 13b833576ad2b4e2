"""Near-duplicate detection using b-bit MinHash, a multi-index Hamming join and exact Jaccard verification.

1. Compute a signature per document, keeping 8 bits of each MinHash value (Li and König, 2010).
2. Pick one representative for each group of documents with identical shingle sets.
3. Use the Hamming join to collect representatives with similar signatures into candidate groups.
4. Verify candidate pairs in each group against the full shingle sets and return the connected components.
   Groups with many unlinked texts, such as pages sharing a template, are first split by rare shingles.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucherbook.llm.batches import (
    to_list_array,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)
from voucherbook.llm.documents import (
    doc_id,
    select_documents,
    text_or_empty,
    text_version_hash,
)
from voucherbook.llm.hamming import HammingIndex, find_neighbour_groups
from voucherbook.llm.linking import LinkPredicate, link_within_groups
from voucherbook.llm.rare_shingles import rare_shingle_groups
from voucherbook.llm.words import WordIndex, ngram_hashes, random_uint64
from voucherbook.operators.keyed import top_n_per_key
from voucherbook.operators.lookup import lookup
from voucherbook.sources.scratch import materialize

_SIGNATURE_SCHEMA = (
    "doc_id long, version long, n_shingles long, digest binary, signature binary"
)
_PAYLOAD_SCHEMA = (
    "node long, payload struct<signature: binary, shingles: array<long>>, bytes long"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash signature settings for near-duplicate detection.

    A text's shingle set contains its distinct n-grams of ``shingle_words`` words, after ASCII lowercasing;
    a shorter text forms a single shingle. Two texts are linked if their Jaccard similarity is at least
    ``threshold``. The false negative rate is below ``miss_rate`` for pairs at the threshold and drops
    quickly above it: with the defaults, it is a thousand times lower at a similarity of 0.85.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    hashes: int = 144
    miss_rate: float = 2e-4

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be above 0 and at most 1"
            )

    @property
    def index(self) -> HammingIndex:
        """The index with the smallest radius that satisfies ``miss_rate``; signature distances are binomial."""
        n = self.hashes
        p_mismatch = (1 - self.threshold) * 255 / 256
        cdf = accumulate(
            math.comb(n, k) * p_mismatch**k * (1 - p_mismatch) ** (n - k)
            for k in range(n)
        )
        return HammingIndex(
            n, sum(probability < 1 - self.miss_rate for probability in cdf)
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        words = WordIndex(pc.ascii_lower(texts))
        hashes = words.hashes()
        all_shingles = ngram_hashes(hashes, self.shingle_words)
        sets = []
        for start, count in zip(words.firsts.tolist(), words.counts.tolist()):
            if count < self.shingle_words:
                # Add the length, since hashes of sequences of different lengths could otherwise collide.
                shingles = ngram_hashes(hashes[start : start + count], count) + count
            else:
                shingles = all_shingles[start : start + count - self.shingle_words + 1]
            shingles = np.sort(shingles.view(np.int64))
            sets.append(shingles[run_starts(shingles)])
        return sets

    def signatures(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return one signature row per shingle set, with an 8-bit hash of the minimum under each permutation."""
        sizes = np.array([len(shingles) for shingles in sets])
        values = np.concatenate(sets).astype(np.uint32)
        starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        multipliers, increments, mixers = (
            random_uint64(3 * self.hashes, seed=1).astype(np.uint32).reshape(3, -1) | 1
        )
        min_hashes = np.empty((self.hashes, len(starts)), np.uint32)
        permuted = np.empty_like(values)
        for row, multiplier, increment in zip(min_hashes, multipliers, increments):
            np.multiply(values, multiplier, out=permuted)
            permuted += increment
            np.minimum.reduceat(permuted, starts, out=row)
        signatures = np.zeros((len(sets), self.hashes), np.uint8)
        signatures[sizes > 0] = (min_hashes.T * mixers) >> 24
        return signatures


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's shingle count, signature and shingle set digest (null if it has no id or shingles)."""

    def compute_batch_signatures(batch: pa.RecordBatch) -> Sequence:
        sets = similarity.shingle_sets(batch["text"])
        digests = [
            xxhash.xxh3_128_digest(shingles) if len(shingles) else None
            for shingles in sets
        ]
        digests = pc.if_else(
            batch["doc_id"].is_valid(), pa.array(digests, pa.binary()), None
        )
        signatures = [row.tobytes() for row in similarity.signatures(sets)]
        return (
            batch["doc_id"],
            batch["version"],
            [len(shingles) for shingles in sets],
            digests,
            signatures,
        )

    return materialize(map_texts(texts, compute_batch_signatures, _SIGNATURE_SCHEMA))


def _find_verified_components(
    texts: DataFrame,
    representatives: DataFrame,
    similarity: SimilarityConfig,
    block_members: int,
) -> DataFrame:
    """Return the ``component`` of each representative ``node`` connected to a smaller id by verified links."""
    index = similarity.index
    threshold = Fraction(similarity.threshold).limit_denominator(10_000)

    def build_payloads(batch: pa.RecordBatch) -> Sequence:
        sets = similarity.shingle_sets(batch["text"])
        sizes = np.array([len(shingles) for shingles in sets])
        fields = [batch["signature"], to_list_array(np.concatenate(sets), sizes)]
        return (
            batch["doc_id"],
            pa.StructArray.from_arrays(fields, ["signature", "shingles"]),
            8 * sizes,
        )

    def build_predicate(payloads: pa.StructArray) -> LinkPredicate:
        within_radius = index.within_radius(payloads.field("signature"))
        sets = payloads.field("shingles")
        values = sets.flatten().to_numpy()
        sizes = sets.value_lengths().to_numpy().astype(np.int64)
        starts = lengths_to_offsets(sizes)

        def is_linked(query: int, others: np.ndarray) -> np.ndarray:
            mask = within_radius(query, others)
            candidates = others[mask]
            query_shingles = values[starts[query] : starts[query + 1]]
            candidate_shingles = values[
                concat_ranges(starts[candidates], sizes[candidates])
            ]
            is_shared = (
                query_shingles.take(
                    np.searchsorted(query_shingles, candidate_shingles), mode="clip"
                )
                == candidate_shingles
            )
            intersection = np.add.reduceat(
                is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            union = sizes[query] + sizes[candidates] - intersection
            mask[mask.nonzero()] = (
                intersection * threshold.denominator >= union * threshold.numerator
            )
            return mask

        return is_linked

    neighbours = find_neighbour_groups(representatives, index, block_members)
    candidate_docs = representatives.join(
        neighbours.select(F.col("node").alias("doc_id")), "doc_id"
    )
    candidate_texts = texts.join(
        candidate_docs.select("doc_id", "version", "signature"), ["doc_id", "version"]
    )
    candidate_texts = top_n_per_key(
        candidate_texts, ["doc_id", "version"], ["signature"], 1
    )
    payloads = materialize(map_texts(candidate_texts, build_payloads, _PAYLOAD_SCHEMA))
    # Use smaller blocks: comparing two shingle sets costs about 60 times as much as comparing two signatures.
    sets_per_block = max(block_members // 8, 8)

    def link_by_rare_shingles(members: DataFrame) -> DataFrame:
        sets = payloads.join(members, "node", "left_semi").select(
            "node", "payload.shingles"
        )
        return link_within_groups(
            rare_shingle_groups(sets, threshold),
            payloads,
            build_predicate,
            sets_per_block,
            None,
        )

    return link_within_groups(
        neighbours, payloads, build_predicate, sets_per_block, link_by_rare_shingles
    )


def _assign_components(
    docs: DataFrame, similarity: SimilarityConfig, block_members: int
) -> DataFrame:
    texts = docs.select(
        doc_id(), text_version_hash().alias("version"), text_or_empty().alias("text")
    )
    signatures = _compute_signatures(texts, similarity)
    by_digest = signatures.filter("digest IS NOT NULL").groupBy("digest")
    first_doc = F.min(F.struct("doc_id", "version", "signature")).alias("first")
    representatives = materialize(by_digest.agg(first_doc).select("digest", "first.*"))

    node_components = _find_verified_components(
        texts, representatives, similarity, block_members
    )
    digest_components = representatives.join(
        node_components, F.col("doc_id") == F.col("node"), "left"
    )
    digest_components = materialize(
        digest_components.select(
            "digest", F.coalesce("component", "doc_id").alias("component_id")
        )
    )
    component = F.coalesce("component_id", "doc_id")
    return lookup(
        signatures.drop("signature"),
        digest_components,
        ["digest"],
        spread_by=["doc_id"],
    ).select(
        "doc_id",
        "version",
        "n_shingles",
        component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"),
    )


def flag_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_members: int = 2048,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    ``component_id`` is the smallest id in the connected component, and the row with that id is kept. The
    number of candidates is never capped; ``block_members`` only controls how many one task compares.

    Rows with null text, no words or a null id are never linked and are always kept. Long texts are not
    truncated. Duplicate rows get the same result. Different texts sharing an id each get a row, and the
    shared id may merge their components. Other columns are ignored. Empty input produces empty output.
    """
    return _assign_components(docs, similarity, block_members).drop("version")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_members: int = 2048,
) -> DataFrame:
    """Return the rows kept by :func:`flag_near_duplicates`, with all columns. Duplicate rows appear once."""
    return select_documents(
        docs, _assign_components(docs, similarity, block_members).filter("kept")
    )
