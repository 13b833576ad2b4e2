"""Tests for detecting and redacting plain and obfuscated PII. All addresses and numbers are synthetic."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    load_sample_texts,
    with_conflicting_columns,
)
from voucherbook.llm import queries
from voucherbook.llm.pii import detect_pii, redact, find_pii_spans

OBFUSCATED_PII = [
    ("email", "jane [at] example [dot] com"),
    ("email", "jane(AT)mail(dot)example.org"),
    ("email", "jane dot doe at example dot com"),
    ("email", "jane @ example.com"),
    ("email", "jаne@exаmple.cоm"),
    ("email", "ja​ne＠example．com"),
    ("email", "𝐣𝐚𝐧𝐞@oﬃce.example"),
    ("ip", "192[.]0[.]2[.]17"),
    ("ip", "192 dot 0 dot 2 dot 17"),
    ("ip", "one nine two dot zero dot two dot one seven"),
    ("card", "four one one one " + "1111 " * 2 + "one one one one"),
    ("card", "４１１１ １１１１ １１１１ １１１１"),
    ("card", "٤١١١-١١١١-١١١١-١١١١"),
    ("phone", "plus one two zero two, five five five, zero one four two"),
    ("phone", "+1 (202) Five-Five-Five-0142"),
    ("phone", "+vier neun drei null eins zwei drei vier fünf sechs"),
]
NON_PII_TEXTS = [
    "Look at the dot product of one or two vectors.",
    "Visit us at example.com, or meet at one, two or three.",
    "Version 1.2.3 costs $5 @ the shop; привет, κόσμε. Un deux trois!",
    "256.1.1.1 and 4111 1111 1111 1112 and +1 555 0142",
]


def reference_spans(text):
    def extract_digits(match):
        return [int(character) for character in re.findall("[0-9]", match)]

    def passes_luhn(match):
        return (
            sum(
                d if n % 2 == 0 else 2 * d - 9 * (d > 4)
                for n, d in enumerate(reversed(extract_digits(match)))
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 12 <= len(extract_digits(match)) <= 19 and passes_luhn(match),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    spans = [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def random_texts(count):
    fragments = [
        *"a _ . . @ @ - + +1 ( ) 0 7 25 255 256 007 4111111111111111 x.org one TWO plus".split(),
        " ",
        " ",
    ]
    fragments += [
        "\n",
        "🙂",
        "é",
        "а",
        "１",
        " dot ",
        " at ",
        "[at]",
        "com",
        "1.2",
        "0000",
    ]
    rng = random.Random(0)
    return ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(count)]


@pytest.mark.parametrize(("kind", "disguise"), OBFUSCATED_PII)
def test_obfuscated_pii_is_detected_at_original_offsets(kind, disguise):
    text = f"🙂 ﬁrst​ [dot] write: {disguise}; thanks"
    assert [
        (span.kind, text[span.start : span.end])
        for span in find_pii_spans(text)
        if span.disguised
    ] == [(kind, disguise)]


@pytest.mark.parametrize("text", NON_PII_TEXTS)
def test_non_pii_text_has_no_false_positives(text):
    assert find_pii_spans(text) == []


def test_query_finds_all_plain_and_obfuscated_spans(spark, tmp_path):
    texts = [
        *load_sample_texts("sf0.01").values(),
        *random_texts(4000),
        *[text for _, text in OBFUSCATED_PII],
        *EDGE_CASE_TEXTS,
    ]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.personal_data(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        plain_spans = reference_spans(text)
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in plain_spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert (
            row.base_sha256
            == sha256(
                ",".join("{}:{}:{}".format(*span) for span in plain_spans).encode()
            ).hexdigest()
        )
        assert row.spans == ",".join(
            "{}:{}:{}".format(*span) for span in find_pii_spans(text)
        )
        assert row.doc_id >= 1000 or row.n_disguised == 0


def test_edge_case_rows_and_long_repetitive_texts(spark):
    fragments = ["a", "1", "1.", "1 ", "+1", "one ", "a dot ", " at a"]
    rows = [
        (None, "a@b.org"),
        (1, "a@b.org"),
        (1, "a@b.org"),
        *[(2, fragment * 100_000 + "; a@b.org") for fragment in fragments],
    ]
    result = detect_pii(with_conflicting_columns(documents(spark, rows))).collect()
    assert len(result) == len(rows)
    for row in result:
        assert (row.pii[-1], row.key) == (
            ("email", len(row.text) - 7, len(row.text), False),
            "extra",
        )
    assert detect_pii(documents(spark, [])).collect() == []


def test_redact_masks_overlapping_spans_and_preserves_other_text(spark):
    texts = [
        "Mail jаne@example.com or 192[.]0[.]2[.]1 today 🙂",
        "Nothing here.",
        "",
        None,
    ]
    redacted_df = redact(documents(spark, enumerate(texts))).orderBy("doc_id")
    assert [row.text for row in redacted_df.collect()] == [
        "Mail <EMAIL> or <IP> today 🙂",
        *texts[1:],
    ]
