"""Load a byte-level BPE vocabulary, broadcast it to executors, and encode text with it."""

from __future__ import annotations

import base64
import os
import unicodedata
from pathlib import Path

import regex
import tiktoken
from pyspark.sql import SparkSession

DEFAULT_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# The GPT-2 pre-tokenization pattern. BPE merges never cross pre-token boundaries.
PRE_TOKEN_RE = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# tiktoken's regex engine overflows its stack on about a million consecutive whitespace characters.
_MAX_WHITESPACE_RUN = 50_000
_LONG_WHITESPACE_RE = regex.compile(rf"(?<!\s)\s{{{_MAX_WHITESPACE_RUN}}}")


class Vocabulary:
    """BPE ranks loaded from a ``.tiktoken`` file, by default the multilingual one in ``TOKENIZER_DIR``.

    Only the driver reads the file. The ranks, about a megabyte, are broadcast to the executors.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        ranks_file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
        )
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, ranks_file.read_bytes().splitlines())
        }
        self._shared = spark.sparkContext.broadcast(
            _build_encoding(PRE_TOKEN_RE.pattern, ranks)
        )

    def ranks(self) -> dict[bytes, int]:
        """Return the mapping from token bytes to token id."""
        encoding = self._shared.value
        return {
            token: encoding.encode_single_token(token)
            for token in encoding.token_byte_values()
        }

    def encode(self, text: str) -> list[int]:
        """Encode a text to token ids, applying BPE per pre-token. Special tokens are treated as ordinary text."""
        if len(text) < _MAX_WHITESPACE_RUN or not _LONG_WHITESPACE_RE.search(text):
            return self._shared.value.encode_ordinary(text)
        no_split_encoding = _build_encoding(r"(?s).+", self.ranks())
        return [
            token
            for pre_token in PRE_TOKEN_RE.findall(text)
            for token in no_split_encoding.encode_ordinary(pre_token)
        ]


def _build_encoding(pattern: str, ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "vocabulary", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def is_safe_split(text: str, boundary: int) -> bool:
    """Return whether ``text`` can be split at a pre-token boundary without changing its tokenization.

    Splitting after whitespace is unsafe because its pre-tokenization depends on what follows. Boundaries
    near characters unassigned in Unicode 3.2 are also rejected, looking back the length of a contraction,
    because the two regex engines may disagree on whether those characters are letters.
    """
    context = text[max(boundary - 4, 0) : boundary + 1]
    return not text[boundary - 1].isspace() and "Cn" not in map(
        unicodedata.ucd_3_2_0.category, context
    )
