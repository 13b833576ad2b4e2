"""Utilities for replacing spans of text."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

# (start, end, replacement), with offsets in code points and an exclusive end.
Edit = tuple[int, int, str]


def merge_overlapping_edits(edits: Iterable[Edit], text_length: int) -> list[Edit]:
    """Sort edits, clamp them to the text and merge overlaps, keeping the earlier edit's replacement."""
    merged = []
    for start, end, replacement in sorted(edits):
        start = min(max(start, 0), text_length)
        end = min(max(end, start), text_length)
        if merged and start < merged[-1][1]:
            start, previous_end, replacement = merged.pop()
            end = max(end, previous_end)
        merged.append((start, end, replacement))
    return merged


def splice_text(text: str, start: int, end: int, edits: Sequence[Edit]) -> str:
    """Return ``text[start:end]`` with ``edits`` applied. They must be sorted, disjoint and within that range."""
    parts = []
    for edit_start, edit_end, replacement in edits:
        parts += text[start:edit_start], replacement
        start = edit_end
    return "".join(parts) + text[start:end]
