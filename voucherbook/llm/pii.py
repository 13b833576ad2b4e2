"""Detect and redact plain or obfuscated PII: email addresses, IP addresses, card numbers and phone numbers.

The detectors run on both the original and the deobfuscated text. Matches in the deobfuscated text are
mapped back, so every span uses offsets into the original text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voucherbook.llm.batches import ddl_to_arrow_type, limit_arrow_batch_size
from voucherbook.llm.deobfuscation import OBFUSCATION_HINT_PATTERN, DeobfuscatedText
from voucherbook.llm.documents import valid_utf8_text
from voucherbook.llm.edits import merge_overlapping_edits, splice_text

_SPANS_TYPE = "array<struct<kind: string, start: long, end: long, disguised: boolean>>"


class Span(NamedTuple):
    """A PII match at code points ``[start, end)``; ``disguised`` is true if found only after deobfuscation."""

    kind: str
    start: int
    end: int
    disguised: bool


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or "0") <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = _extract_digits(match)[::-1]
    luhn_sum = sum(digits[0::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15


# (*SKIP) resumes after a failed run of characters instead of inside it, keeping matching linear on long runs.
_DETECTORS = {
    "email": (
        regex.compile(
            r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        bool,
    ),
    "ip": (regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"), _is_ip),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9]++)++"), _is_card),
    "phone": (regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}
PII_KINDS = tuple(_DETECTORS)


def _detect(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield the leftmost non-overlapping matches of each kind. Matches that fail validation are not rescanned."""
    for kind, (pattern, is_valid) in _DETECTORS.items():
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def find_pii_spans(text: str) -> list[Span]:
    """Return all PII spans in a text, sorted by start offset and then in ``PII_KINDS`` order."""
    plain_matches = set(_detect(text))
    deobfuscated = DeobfuscatedText(text)
    deobfuscated_matches = (
        _detect(deobfuscated.text) if deobfuscated.text != text else ()
    )
    all_matches = plain_matches | {
        (kind, *deobfuscated.source_span(start, end))
        for kind, start, end in deobfuscated_matches
    }
    spans = (Span(*span, disguised=span not in plain_matches) for span in all_matches)
    return sorted(
        spans, key=lambda span: (span.start, PII_KINDS.index(span.kind), span.end)
    )


def detect_pii(docs: DataFrame) -> DataFrame:
    """Add a ``pii`` array column with one :class:`Span` struct per match. Does not shuffle.

    Spans of different kinds may overlap, and an obfuscated span may overlap a plain match within it.

    Null or empty texts have no spans, invalid UTF-8 is read as U+FFFD, and long texts are not truncated.
    Rows are processed independently, regardless of id. An existing ``pii`` column is replaced and other
    columns pass through. Empty input produces empty output.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        # Prefilter with a single regex, since most texts contain no digit, "@" or sign of obfuscation.
        candidates = pc.if_else(
            pc.match_substring_regex(texts, f"[0-9@]|{OBFUSCATION_HINT_PATTERN}"),
            texts,
            None,
        )
        return pa.array(
            [find_pii_spans(text) if text else [] for text in candidates.to_pylist()],
            arrow_type,
        )

    limit_arrow_batch_size(docs.sparkSession)
    arrow_type = ddl_to_arrow_type(_SPANS_TYPE)
    return docs.withColumn(
        "pii", F.arrow_udf(detect_batch, _SPANS_TYPE)(valid_utf8_text())
    )


def build_redaction_edits(spans: Column | str = "pii") -> Column:
    """Build edits that replace each span with a placeholder such as ``<EMAIL>``; see ``apply_edits``."""

    def to_edit(span: Column) -> Column:
        placeholder = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
        return F.struct(
            span["start"].alias("start"),
            span["end"].alias("end"),
            placeholder.alias("replacement"),
        )

    return F.transform(spans, to_edit)


def redact(docs: DataFrame) -> DataFrame:
    """Run :func:`detect_pii` and apply :func:`build_redaction_edits` to ``text``, merging overlapping spans."""

    def redact_batch(texts: pa.Array, edit_lists: pa.Array) -> pa.Array:
        redacted_texts = [
            text
            and splice_text(
                text,
                0,
                len(text),
                merge_overlapping_edits(
                    (tuple(edit.values()) for edit in edits), len(text)
                ),
            )
            for text, edits in zip(texts.to_pylist(), edit_lists.to_pylist())
        ]
        return pa.array(redacted_texts, pa.string())

    redacted = F.arrow_udf(redact_batch, "string")(
        F.when(F.size("pii") > 0, valid_utf8_text()), build_redaction_edits()
    )
    return detect_pii(docs).withColumn("text", F.coalesce(redacted, "text"))
