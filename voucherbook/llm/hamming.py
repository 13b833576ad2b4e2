"""Self-join of byte signatures on Hamming distance, using multi-index hashing.

Signatures are split into ``radius // 2 + 1`` chunks. By the pigeonhole principle, if two signatures differ
in at most ``radius`` bytes, some chunk differs in at most one. Each chunk is therefore indexed once per
possible mismatch position, with the byte at that position excluded. Any two signatures within the radius
then share a key. See Norouzi et al., "Fast Search in Hamming Space with
Multi-Index Hashing" (2012).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucherbook.llm.linking import (
    LinkPredicate,
    components_to_groups,
    link_within_groups,
)
from voucherbook.llm.repeats import find_duplicate_entries
from voucherbook.llm.words import random_uint64, mix64
from voucherbook.operators.lookup import lookup
from voucherbook.sources.scratch import materialize

_ENTRY_DTYPE = np.dtype([("key", "i8"), ("doc_id", "i8")])


@dataclass(frozen=True)
class HammingIndex:
    """Index for finding signatures of ``length`` bytes that differ in at most ``radius`` positions."""

    length: int
    radius: int

    def __post_init__(self):
        if not 0 <= self.radius < self.length:
            raise ValueError(
                "the radius must be at least 0 and less than the signature's length"
            )

    def matrix(self, signatures: pa.Array) -> np.ndarray:
        """Convert a binary column to a byte matrix with one row per signature."""
        return np.frombuffer(b"".join(signatures.to_pylist()), np.uint8).reshape(
            -1, self.length
        )

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one key per signature byte: a hash of its position and the other bytes in its chunk."""
        num_chunks = self.radius // 2 + 1
        chunk_starts = np.arange(num_chunks) * self.length // num_chunks
        multipliers, position_salts = random_uint64(2 * self.length, seed=0).reshape(
            2, -1
        )
        terms = signatures * multipliers
        chunk_sums = np.repeat(
            np.add.reduceat(terms, chunk_starts, axis=1),
            np.diff(chunk_starts, append=self.length),
            axis=1,
        )
        return mix64(chunk_sums - terms + position_salts).view(np.int64)

    def within_radius(self, signatures: pa.Array) -> LinkPredicate:
        """Return a predicate that checks the exact Hamming distance between signatures in a block."""
        rows = self.matrix(signatures)
        return (
            lambda query, candidates: (rows[candidates] != rows[query]).sum(
                axis=1, dtype=np.uint16
            )
            <= self.radius
        )


def _build_buckets(signatures: DataFrame, index: HammingIndex) -> DataFrame:
    """Return the buckets of documents that share an index key, as ``group`` and ``node`` rows."""

    def build_entries(batch: pa.RecordBatch) -> np.ndarray:
        entries = np.empty(len(batch) * index.length, _ENTRY_DTYPE)
        entries["key"] = index.keys(index.matrix(batch["signature"])).ravel()
        entries["doc_id"] = np.repeat(batch["doc_id"].to_numpy(), index.length)
        return entries

    expected_entries = signatures.count() * index.length
    shared_entries = materialize(
        find_duplicate_entries(
            signatures,
            build_entries,
            _ENTRY_DTYPE,
            ["key"],
            expected_entries,
            with_first=True,
        )
    )
    # Near-duplicates share most of their keys. Deriving the bucket id from its members merges identical buckets.
    bucket_id = F.xxhash64(F.sum(F.xxhash64("doc_id").cast("decimal(20,0)")))
    buckets_by_key = materialize(
        shared_entries.groupBy("key").agg(
            bucket_id.alias("group"), F.count("*").alias("count")
        )
    )
    bucketed = lookup(
        shared_entries, buckets_by_key, ["key"], spread_by=["doc_id"], counts="count"
    )
    return materialize(
        bucketed.select("group", F.col("doc_id").alias("node")).distinct()
    )


def _link_all_bucket_members(members: DataFrame) -> DataFrame:
    """Link every member of a bucket to the bucket's smallest node."""
    roots = materialize(
        members.groupBy("group").agg(
            F.min("node").alias("component"), F.count("*").alias("count")
        )
    )
    joined = lookup(members, roots, ["group"], spread_by=["node"], counts="count")
    return joined.select("node", "component").distinct()


def find_neighbour_groups(
    signatures: DataFrame, index: HammingIndex, max_block_members: int
) -> DataFrame:
    """Return ``node`` and ``group`` for every document with a neighbour, given ``doc_id`` and ``signature``.

    A group is a connected component, so it contains both signatures of every pair within the radius. A
    large bucket of mutually distant signatures is assigned to a single group without pairwise comparison.
    """
    signatures = signatures.select("doc_id", "signature")
    payloads = signatures.toDF("node", "payload").withColumn(
        "bytes", F.lit(index.length)
    )
    buckets = _build_buckets(signatures, index)
    return components_to_groups(
        link_within_groups(
            buckets,
            payloads,
            index.within_radius,
            max_block_members,
            _link_all_bucket_members,
        )
    )
