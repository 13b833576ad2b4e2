"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import base64
import os
import random
import re
from collections.abc import Iterable, Sequence
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import sample_dir

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "word",
    "É é İ ß x y",
    "nul\x00byte \x1c 🙂 漢字",
    " edge  spaces ",
]
# Disable broadcast joins and AQE so that the operators must handle key skew themselves.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}

_FUNCTION_WORDS = {
    "en": "the of and to a in is that it for".split(),
    "de": "der die und den von zu das mit".split(),
}
# Column names that the operators use internally.
_CONFLICTING_COLUMNS = (
    *"key row document version hash content size item group node label count kept keep_id words start".split(),
    *"n_words n_tokens token_ids token_tree reencoded_chars pii features shard common_words".split(),
    *("_lane", "_position", "_place", "with.dot"),
)


def documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text, lang, source)`` rows; ``lang`` and ``source`` are optional."""
    records = [
        {"lang": "en", "source": "web"} | dict(zip(SCHEMA.names, row)) for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA)).repartition(
        partitions
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return docs.select(
        "*", *[F.lit("extra").alias(name) for name in _CONFLICTING_COLUMNS]
    )


def generate_prose(seed: int, num_words: int, lang: str = "en") -> str:
    """Generate sentences of random pseudo-words mixed with about 20% function words."""
    rng, words = random.Random(seed), []
    for i in range(num_words):
        word = "".join(
            rng.choice("bdfgklmnprst") + rng.choice("aeiou")
            for _ in range(rng.randint(3, 4))
        )
        word = rng.choice(_FUNCTION_WORDS[lang]) if rng.random() < 0.2 else word
        words.append(word.capitalize() if i % 12 == 0 else word + "." * (i % 12 == 11))
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def load_sample_texts(scale_factor: str) -> dict[int, str]:
    """Load the texts of a sample dataset, keyed by ``doc_id``."""
    table = pq.read_table(f"{sample_dir(scale_factor)}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@cache
def plain_tiktoken() -> tiktoken.Encoding:
    """Load the default vocabulary directly into tiktoken, independently of the code under test."""
    lines = (
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
        .read_bytes()
        .splitlines()
    )
    ranks = {base64.b64decode(line.split()[0]): int(line.split()[1]) for line in lines}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    return tiktoken.Encoding(
        "plain", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def generate_boundary_text(rng: random.Random, num_fragments: int) -> str:
    """Generate text from fragments whose pre-token boundaries depend on the surrounding context."""
    fragments = [
        *"' 's 're 'll s e l the ing a 1 42 . !! é 漢 🙂 ́ \U00011db0".split(),
        " ",
        " ",
        "  ",
        "\n",
        "\n\n",
    ]
    fragments += [" ", "\x1c", "<|endoftext|>", "x" * 40, " " * 40, "7" * 40]
    return "".join(rng.choices(fragments, k=num_fragments))
