"""Byte-level BPE encoding in overlapping chunks, and decoding.

Long texts are split into overlapping chunks that are pre-tokenised in parallel. A chunk may start in the
middle of a pre-token, but the split pattern has no lookbehind, so once two chunks share a boundary, all
later boundaries match. The first shared boundary in an overlap is a split point (``seam``). The pieces
between split points are then encoded in parallel, giving the same token ids as encoding the whole text.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voucherbook.llm.batches import (
    limit_arrow_batch_size,
    concat_binary_lists,
    to_list_array,
    map_texts,
    get_shuffle_partitions,
)
from voucherbook.llm.documents import doc_id, text_version_hash, valid_utf8_text
from voucherbook.llm.vocabulary import PRE_TOKEN_RE, Vocabulary, is_safe_split

_DOCUMENT_KEY = ["doc_id", "version"]
_CHUNK_SCHEMA = "doc_id long, version long, start long, text string"
_SCANNED_CHUNK_SCHEMA = "doc_id long, version long, start long, copies long, text string, head array<long>, tail array<long>"


def _split_into_chunks(
    batch: pa.RecordBatch, chunk_chars: int, overlap: int
) -> Sequence:
    """Split each text into chunks that overlap the next chunk by ``overlap`` characters."""
    texts = batch["text"].to_pylist()
    row_indices, starts = zip(
        *[
            (row, start)
            for row, text in enumerate(texts)
            for start in range(0, len(text), chunk_chars)
        ]
    )
    chunks = [
        texts[row][start : start + chunk_chars + overlap]
        for row, start in zip(row_indices, starts)
    ]
    return (
        *(batch[name].take(list(row_indices)) for name in _DOCUMENT_KEY),
        starts,
        chunks,
    )


def _pre_tokenise(batch: pa.RecordBatch, chunk_chars: int, overlap: int) -> Sequence:
    """Add the candidate split points in each chunk's leading and trailing overlap."""
    head_splits, tail_splits = [], []
    for start, text in zip(batch["start"].to_pylist(), batch["text"].to_pylist()):
        end_offsets = np.cumsum(list(map(len, PRE_TOKEN_RE.findall(text))))
        # A contraction spans up to three characters, so boundaries closer to the end may be truncation artefacts.
        end_offsets = end_offsets[end_offsets <= len(text) - 3]
        head_splits.append(
            [
                start + end
                for end in end_offsets[end_offsets < overlap].tolist()
                if is_safe_split(text, end)
            ]
        )
        tail_splits.append(
            [
                start + end
                for end in end_offsets[end_offsets > chunk_chars].tolist()
                if is_safe_split(text, end)
            ]
        )
    return *batch.columns, head_splits, tail_splits


def _stitch_chunks(scanned_chunks: DataFrame, chunk_chars: int) -> DataFrame:
    """Reassemble chunks into pieces between split points. If an overlap has none, the piece spans both chunks."""
    doc_window = Window.partitionBy(*_DOCUMENT_KEY).orderBy("start")
    split_point = F.array_min(F.array_intersect("head", F.lag("tail").over(doc_window)))
    begin = F.coalesce("seam", "start")
    end = F.coalesce(F.lead(begin).over(doc_window), F.col("start") + chunk_chars)
    trimmed_text = F.substring(
        "text", (begin - F.col("start") + 1).cast("int"), (end - begin).cast("int")
    )
    trimmed_chunks = scanned_chunks.withColumn("seam", split_point).select(
        *_DOCUMENT_KEY,
        "copies",
        "start",
        F.max("seam").over(doc_window).alias("piece"),
        trimmed_text.alias("text"),
    )
    return (
        trimmed_chunks.repartition(
            get_shuffle_partitions(trimmed_chunks), *_DOCUMENT_KEY, "piece"
        )
        .groupBy(*_DOCUMENT_KEY, "copies", "piece")
        .agg(F.array_join(_collect_ordered("text", by="start"), "").alias("text"))
    )


def _collect_ordered(value_col: str, by: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(by, value_col)))[value_col]


def _encode_pieces(pieces: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace the ``text`` column with its ``token_ids``."""

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            ids, lengths = array("i"), []
            for text in texts:
                tokens = vocabulary.encode(text.as_py())
                ids.fromlist(tokens)
                lengths.append(len(tokens))
            yield to_list_array(np.asarray(ids), np.array(lengths))

    return pieces.withColumn(
        "token_ids", F.arrow_udf(encode_batches, "array<int>")("text")
    ).drop("text")


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = 1 << 15,
    overlap: int = 256,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``token_ids``, matching tiktoken's output for the whole text.

    ``chunk_chars`` and ``overlap`` have no effect on the token ids. Texts that fit in a single chunk are
    encoded whole, without a shuffle.

    Null or empty text yields no tokens, and invalid UTF-8 is read as U+FFFD. Duplicate rows and rows with
    a null ``doc_id`` are preserved. Other columns are ignored, and empty input gives empty output.
    """
    if not 8 <= overlap <= chunk_chars:
        raise ValueError("overlap must be at least 8 and at most chunk_chars")
    texts = docs.select(doc_id(), valid_utf8_text().alias("text"))
    is_single_chunk = F.octet_length("text") <= chunk_chars
    chunk_kwargs = {"chunk_chars": chunk_chars, "overlap": overlap}

    long_texts = texts.filter(~is_single_chunk).withColumn(
        "version", text_version_hash()
    )
    chunks = (
        map_texts(
            long_texts, partial(_split_into_chunks, **chunk_kwargs), _CHUNK_SCHEMA
        )
        .repartition(get_shuffle_partitions(docs), *_DOCUMENT_KEY, "start")
        .groupBy(*_DOCUMENT_KEY, "start")
        .agg(F.count("*").alias("copies"), F.first("text").alias("text"))
    )
    pieces = _stitch_chunks(
        map_texts(
            chunks, partial(_pre_tokenise, **chunk_kwargs), _SCANNED_CHUNK_SCHEMA
        ),
        chunk_chars,
    )
    encoded_long_texts = (
        _encode_pieces(pieces, vocabulary)
        .groupBy(*_DOCUMENT_KEY, "copies")
        .agg(F.flatten(_collect_ordered("token_ids", by="piece")).alias("token_ids"))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    )
    return _encode_pieces(texts.filter(is_single_chunk), vocabulary).unionByName(
        encoded_long_texts.select("doc_id", "token_ids")
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add two binary columns derived from ``token_ids``: the ``decoded`` text, and ``packed_ids`` for training.

    ``decoded`` concatenates the token bytes; a token may hold part of a character, so only a complete
    text is guaranteed to be valid UTF-8. ``packed_ids`` stores each id as a little-endian uint32.
    Null ``token_ids`` yield null, and an out-of-vocabulary id is an error.

    If nothing else uses the token ids from :func:`encode`, Spark runs both steps in one Python worker.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        id_to_token = {rank: token for token, rank in vocabulary.ranks().items()}
        token_lookup = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )
        for ids in batches:
            id_bytes = (
                pa.array(ids.flatten().to_numpy().astype("<u4"))
                .view(pa.binary(4))
                .cast(pa.binary())
            )
            columns = [
                concat_binary_lists(ids, token_lookup.take(ids.flatten())),
                concat_binary_lists(ids, id_bytes),
            ]
            yield pa.StructArray.from_arrays(columns, ["text", "ids"])

    limit_arrow_batch_size(encoded.sparkSession)
    decoded = encoded.withColumn(
        "decoded", F.arrow_udf(decode_batches, "text binary, ids binary")("token_ids")
    )
    return decoded.withColumns(
        {"decoded": F.col("decoded.text"), "packed_ids": F.col("decoded.ids")}
    )
