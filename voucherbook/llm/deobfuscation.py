"""Deobfuscate addresses and numbers while tracking each character's offset in the source text."""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator

# Yields (start, end, replacement) for each span to replace, from left to right.
Transducer = Callable[[str], Iterable[tuple[int, int, str]]]

# Maps Cyrillic and Greek letters and typographic punctuation to their ASCII lookalikes.
_HOMOGLYPHS = {
    **dict(zip("аеіјкорсѕухԁһӏ", "aeijkopcsyxdhl")),
    **dict(zip("АВЕІЈКМНОРСЅТХ", "ABEIJKMHOPCSTX")),
    **dict(zip("αικνορυ", "aikvopu")),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ABEZHIKMNOPTYX")),
    **dict.fromkeys("‐‑‒–−", "-"),
    **dict.fromkeys("。｡", "."),
}
# The words for 0 to 9 in English, French, German and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
# Top-level domains that mark "name at host dot tld" as an email address rather than prose.
_TLD_PATTERN = "com|org|net|edu|gov|mil|int|info|biz|io|co|ai|app|dev|eu|uk|de|fr|es|nl|ru|cn|jp|br|ca|au|ch"

_DIGITS_BY_NAME = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
_DIGIT_NAME_PATTERN = "|".join(_DIGITS_BY_NAME)
_OPEN, _CLOSE = r"[\[({<] ?", r" ?[\])}>]"
_BRACKETED_AT_PATTERN = rf" ?{_OPEN}(?:at|@){_CLOSE} ?"
_OBFUSCATED_DOT_PATTERN = rf" ?{_OPEN}(?:dot|\.){_CLOSE} ?| dot "
_DOMAIN_LABEL_PATTERN = "[a-z0-9-]++"

_NUMBER_PART_PATTERN = rf"(?:(?:{_DIGIT_NAME_PATTERN})\b|[0-9]++)"
_NUMBER_RE = re.compile(
    rf"\b(?:plus )?{_NUMBER_PART_PATTERN}(?:(?:{_OBFUSCATED_DOT_PATTERN}|[ ,.()-]{{1,3}}){_NUMBER_PART_PATTERN})++",
    re.I,
)
_NUMBER_WORD_RE = re.compile(
    rf"(plus) |\b({_DIGIT_NAME_PATTERN})\b(?:(?:, |[ -])(?=(?:{_DIGIT_NAME_PATTERN})\b))?",
    re.I,
)
_SEPARATOR_RE = re.compile(
    rf"(?P<at>{_BRACKETED_AT_PATTERN}"
    rf"| @ (?={_DOMAIN_LABEL_PATTERN}(?:\.|{_OBFUSCATED_DOT_PATTERN})[a-z0-9])"
    rf"| at (?=(?:{_DOMAIN_LABEL_PATTERN}(?:\.|{_OBFUSCATED_DOT_PATTERN})){{0,8}}{_DOMAIN_LABEL_PATTERN}(?:{_OBFUSCATED_DOT_PATTERN})(?:{_TLD_PATTERN})\b))"
    rf"|{_OBFUSCATED_DOT_PATTERN}",
    re.I,
)
# Accented Latin letters are excluded because they are ordinary text, not obfuscation.
_UNUSUAL_CHARACTER_RE = re.compile("[^\x00-\x7fÀ-ž]")

# Prefilter in RE2 syntax. A text with no match is left unchanged by every transducer.
OBFUSCATION_HINT_PATTERN = (
    rf"[^\x00-\x7fÀ-ž]|(?i:{_OPEN}(?:at|@|dot|\.){_CLOSE}| dot | @ "
    rf"|(?:{_DIGIT_NAME_PATTERN}|[0-9])[ ,.()-]{{1,3}}(?:{_DIGIT_NAME_PATTERN}|[0-9]))"
)


def fold_homoglyphs(text: str) -> Iterator[tuple[int, int, str]]:
    """Yield edits that map homoglyphs, compatibility forms and Unicode digits to ASCII and drop format characters."""
    for match in _UNUSUAL_CHARACTER_RE.finditer(text):
        character = match[0]
        if unicodedata.category(character) == "Cf":
            replacement = ""
        elif character.isdecimal():
            replacement = str(unicodedata.decimal(character))
        else:
            replacement = _HOMOGLYPHS.get(character) or unicodedata.normalize(
                "NFKC", character
            )
        if replacement.isascii():
            yield *match.span(), replacement


def read_spelled_digits(text: str) -> Iterator[tuple[int, int, str]]:
    """Yield edits within digit sequences that convert "four one five" to "415" and a leading "plus" to "+"."""
    for number_match in _NUMBER_RE.finditer(text):
        for word_match in _NUMBER_WORD_RE.finditer(text, *number_match.span()):
            if replacement := (
                "+" if word_match[1] else _DIGITS_BY_NAME.get(word_match[2].lower())
            ):
                yield *word_match.span(), replacement


def restore_separators(text: str) -> Iterator[tuple[int, int, str]]:
    """Yield edits that convert forms such as "[at]" and " dot " to "@" and ".".

    A bare " at " is converted only when it precedes an obfuscated domain.
    """
    for match in _SEPARATOR_RE.finditer(text):
        yield *match.span(), "@" if match["at"] else "."


class RewrittenText:
    """The ``text`` produced by applying one transducer, with an offset mapping back to the source."""

    def __init__(self, source: str, transducer: Transducer):
        # Per replacement: its output start in _starts, and (output end, source start, source end) in _replaced.
        self._starts, self._replaced = [0], [(0, 0, 0)]
        parts, source_offset, output_offset = [], 0, 0
        for start, end, replacement in transducer(source):
            parts += source[source_offset:start], replacement
            self._starts.append(output_offset + start - source_offset)
            source_offset = end
            output_offset = self._starts[-1] + len(replacement)
            self._replaced.append((output_offset, start, end))
        self.text = "".join(parts) + source[source_offset:]

    def origin(self, position: int) -> tuple[int, int]:
        """Return the source span that produced the character at ``position``."""
        output_end, start, end = self._replaced[
            bisect_right(self._starts, position) - 1
        ]
        return (
            (start, end)
            if position < output_end
            else (end + position - output_end, end + position - output_end + 1)
        )


class DeobfuscatedText:
    """The ``text`` produced by applying all three transducers in sequence."""

    def __init__(self, source: str):
        self.text, self._steps = source, []
        for transducer in (fold_homoglyphs, read_spelled_digits, restore_separators):
            self._steps.append(RewrittenText(self.text, transducer))
            self.text = self._steps[-1].text

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Return the source span that produced ``text[start:end]``, which must not be empty."""
        for step in reversed(self._steps):
            start = step.origin(start)[0]
            end = step.origin(end - 1)[1]
        return start, end
