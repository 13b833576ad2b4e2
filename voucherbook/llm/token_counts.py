"""Token counts that are updated incrementally after edits, without re-encoding the whole text.

A document's count is stored as a segment tree. Its leaves are runs of whole pre-tokens, and each node
holds the character and token counts of its subtree. Edits are located by the character counts. Only the
affected leaves are re-encoded, plus any neighbour adjacent to the edit, and only their ancestors are updated.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voucherbook.llm.batches import ddl_to_arrow_type, limit_arrow_batch_size
from voucherbook.llm.documents import valid_utf8_text
from voucherbook.llm.edits import Edit, merge_overlapping_edits, splice_text
from voucherbook.llm.vocabulary import Vocabulary, is_safe_split

_TOKEN_TREE_TYPE = "struct<chars: array<int>, tokens: array<int>>"
_EDIT_RESULT_TYPE = (
    f"struct<text: string, token_tree: {_TOKEN_TREE_TYPE}, reencoded_chars: long>"
)
# Pre-token boundaries that depend only on the two adjacent characters: after letters, digits or other symbols.
_SAFE_BOUNDARY_RE = regex.compile(r"\p{L}\P{L}|\p{N}\P{N}|\S\s")


def _split_into_leaves(text: str, leaf_chars: int) -> Iterator[str]:
    """Split a text at the first safe boundary after every ``leaf_chars`` characters."""
    start, search_from = 0, leaf_chars - 1
    while match := _SAFE_BOUNDARY_RE.search(text, search_from):
        search_from = boundary = match.start() + 1
        if is_safe_split(text, boundary):
            yield text[start:boundary]
            start = boundary
            search_from = boundary + leaf_chars - 1
    yield text[start:]


@dataclass
class TokenTree:
    """Segment tree in heap order: node 1 is the root, and node ``n`` has children ``2n`` and ``2n + 1``."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def of_text(cls, text: str, vocabulary: Vocabulary, leaf_chars: int) -> TokenTree:
        """Build a tree by splitting a text into leaves and encoding each one."""
        return cls.of_leaves(
            [
                (len(leaf), len(vocabulary.encode(leaf)))
                for leaf in _split_into_leaves(text, leaf_chars)
            ]
        )

    @classmethod
    def of_leaves(cls, leaves: Sequence[tuple[int, int]]) -> TokenTree:
        """Build a tree from per-leaf (chars, tokens) counts, padding with empty leaves to a power of two."""
        width = 1 << (len(leaves) - 1).bit_length()
        chars, tokens = (
            [0] * width + list(counts) + [0] * (width - len(leaves))
            for counts in zip(*leaves)
        )
        for node in range(width - 1, 0, -1):
            chars[node] = chars[2 * node] + chars[2 * node + 1]
            tokens[node] = tokens[2 * node] + tokens[2 * node + 1]
        return cls(chars, tokens)

    def locate(self, position: int) -> tuple[int, int]:
        """Return the leaf node containing ``position`` (clamped to the text) and that leaf's start offset."""
        position = max(min(position, self.chars[1] - 1), 0)
        node = 1
        start = 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def set_leaf(self, node: int, chars: int, tokens: int) -> None:
        """Set a leaf's counts and propagate the change to its ancestors."""
        char_delta = chars - self.chars[node]
        token_delta = tokens - self.tokens[node]
        while node:
            self.chars[node] += char_delta
            self.tokens[node] += token_delta
            node //= 2

    def replace(self, first: int, last: int, leaves: Sequence[tuple[int, int]]) -> None:
        """Replace leaf nodes ``first`` through ``last`` with ``leaves``, rebuilding the tree if they do not fit."""
        if len(leaves) <= last - first + 1:
            for index, node in enumerate(range(first, last + 1)):
                self.set_leaf(node, *(leaves[index] if index < len(leaves) else (0, 0)))
            return
        nodes = list(zip(self.chars, self.tokens))
        all_leaves = [*nodes[len(nodes) // 2 : first], *leaves, *nodes[last + 1 :]]
        rebuilt = self.of_leaves([leaf for leaf in all_leaves if leaf[0]])
        self.chars, self.tokens = rebuilt.chars, rebuilt.tokens

    def edit(
        self, text: str, edits: Iterable[Edit], vocabulary: Vocabulary, leaf_chars: int
    ) -> tuple[str, int]:
        """Apply edits to the tree's ``text``. Return the new text and the number of characters re-encoded."""
        edits = merge_overlapping_edits(edits, len(text))
        regions = []
        for edit in edits:
            # Include the character on each side, as both determine whether a boundary at the edit's edge is still valid.
            (_, begin), (last, last_start) = self.locate(edit[0] - 1), self.locate(
                edit[1]
            )
            if not regions or begin >= regions[-1][1]:
                regions.append([begin, None, []])
            regions[-1][1] = last_start + self.chars[last]
            regions[-1][2].append(edit)
        if edits and not text:
            regions = [[0, 0, edits]]

        reencoded_chars = 0
        for begin, end, region_edits in reversed(regions):
            region = splice_text(text, begin, end, region_edits)
            (first, _), (last, _) = self.locate(begin), self.locate(end - 1)
            # Allow leaves to reach twice their normal size before the tree has to be rebuilt.
            target_chars = min(
                max(leaf_chars, len(region) // (last - first + 1) + 1), 2 * leaf_chars
            )
            self.replace(
                first,
                last,
                [
                    (len(leaf), len(vocabulary.encode(leaf)))
                    for leaf in _split_into_leaves(region, target_chars)
                ],
            )
            reencoded_chars += len(region)
        return splice_text(text, 0, len(text), edits), reencoded_chars


def _with_token_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_tokens", F.col("token_tree.tokens")[1].cast("bigint"))


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, leaf_chars: int = 256
) -> DataFrame:
    """Add ``n_tokens`` and the ``token_tree`` required by :func:`apply_edits`, without a shuffle.

    A null or empty text has no tokens, invalid UTF-8 is read as U+FFFD, and long texts are not truncated.
    Rows are processed independently, regardless of id. Other columns pass through unless an added column
    has the same name, and empty input gives empty output.
    """

    def build_trees(texts: pa.Array) -> pa.Array:
        trees = [
            vars(TokenTree.of_text(text, vocabulary, leaf_chars))
            for text in texts.to_pylist()
        ]
        return pa.array(trees, arrow_type)

    limit_arrow_batch_size(docs.sparkSession)
    arrow_type = ddl_to_arrow_type(_TOKEN_TREE_TYPE)
    return _with_token_count(
        docs.withColumn(
            "token_tree", F.arrow_udf(build_trees, _TOKEN_TREE_TYPE)(valid_utf8_text())
        )
    )


def apply_edits(
    docs: DataFrame, edits: Column | str, vocabulary: Vocabulary, leaf_chars: int = 256
) -> DataFrame:
    """Apply each row's edits to ``text``, ``token_tree`` and ``n_tokens``, and add ``reencoded_chars``.

    ``edits`` is an array of ``start``, ``end`` and ``replacement`` structs, all relative to the current text;
    see :func:`merge_overlapping_edits`. A null replacement deletes the range, and an edit with a null start or
    end is ignored. Rows without edits are unchanged, including null texts. The result can be edited again.
    """

    def edit_batch(texts: pa.Array, trees: pa.Array, edit_lists: pa.Array) -> pa.Array:
        results = []
        for text, tree_fields, row_edits in zip(
            texts.to_pylist(), trees.to_pylist(), edit_lists.to_pylist()
        ):
            if not row_edits:
                results.append(None)
                continue
            tree, row_edits = TokenTree(**tree_fields), [
                (edit["start"], edit["end"], edit["replacement"] or "")
                for edit in row_edits
            ]
            text, n_reencoded = tree.edit(text, row_edits, vocabulary, leaf_chars)
            results.append(
                {"text": text, "token_tree": vars(tree), "reencoded_chars": n_reencoded}
            )
        return pa.array(results, arrow_type)

    limit_arrow_batch_size(docs.sparkSession)
    arrow_type = ddl_to_arrow_type(_EDIT_RESULT_TYPE)
    edits = F.filter(
        edits, lambda edit: edit["start"].isNotNull() & edit["end"].isNotNull()
    )
    # Send the text and tree to Python only for rows that have edits.
    has_edits = F.size(edits) > 0
    result = F.arrow_udf(edit_batch, _EDIT_RESULT_TYPE)(
        F.when(has_edits, valid_utf8_text()),
        F.when(has_edits, F.col("token_tree")),
        edits,
    )
    edited = docs.withColumn("reencoded_chars", result)
    updated_columns = {
        name: F.coalesce(f"reencoded_chars.{name}", name)
        for name in ("text", "token_tree")
    }
    reencoded_chars = F.coalesce("reencoded_chars.reencoded_chars", F.lit(0))
    return _with_token_count(
        edited.withColumns({**updated_columns, "reencoded_chars": reencoded_chars})
    )
