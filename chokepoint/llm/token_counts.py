"""Incremental token counts that are updated after edits without re-encoding the whole document.

A byte-level BPE tokenizer splits text into pre-tokens and encodes each independently, so counts are additive across any
guaranteed pre-token boundary. Each document has a segment tree whose leaves are short runs of whole pre-tokens and whose
nodes store the character and token counts of their subtrees. An edit re-encodes only the affected leaves.
"""

import base64
import os
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from chokepoint.llm.frames import add_arrow_columns, cache_per_worker, read_file
from chokepoint.llm.text import BoundedCache

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
LEAF_CHARS = 128
EDITS_TYPE = "array<struct<start: bigint, length: bigint, replacement: string>>"

# Pre-tokenization pattern for byte-level BPE vocabularies.
PRE_TOKEN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Matches the character before a guaranteed pre-token boundary, which depends only on that character and the next.
_BEFORE_BOUNDARY = r"\p{L}(?=\P{L})|\p{N}(?=\P{N})|\S(?=\s)"

_TREE_SCHEMA = "token_tree struct<chars: array<int>, tokens: array<int>>"


def count_tokens(
    docs: DataFrame, ranks_path: str | None = None, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Add each text's token count as `n_tokens`, and the `token_tree` that `apply_edits` uses to update it.

    The rank file defaults to `DEFAULT_RANKS` in the TOKENIZER_DIR directory. Special tokens are encoded as ordinary
    text. Null or empty text has zero tokens. Each row is counted independently, including duplicates.
    """
    get_counter = _get_counter_factory(docs, ranks_path, leaf_chars)

    def build_trees(texts: pa.Array) -> tuple[list, list]:
        trees = [
            TokenTree.of_leaves(get_counter().leaves(text or ""))
            for text in texts.to_pylist()
        ]
        return [tree.tokens for tree in trees], [tree.as_row() for tree in trees]

    return add_arrow_columns(
        docs, build_trees, ["text"], f"n_tokens bigint, {_TREE_SCHEMA}"
    )


def apply_edits(
    docs: DataFrame, ranks_path: str | None = None, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Apply each row's `edits` to its `text`, update `n_tokens` and `token_tree`, and add `n_chars_encoded`.

    `edits` has the type `EDITS_TYPE`. An edit replaces `length` code points at the zero-based offset `start`. Edits
    apply in array order, and each offset refers to the text produced by the preceding edits. Ranges are clamped to
    the text. A null array, edit or start is a no-op, and a null length or replacement is treated as empty. Null text
    is treated as empty and stays null if nothing is inserted. The tree is rebuilt if it is null or its character count
    does not match the text. The result can be stored and edited again, provided the same rank file is used.
    """
    get_counter = _get_counter_factory(docs, ranks_path, leaf_chars)

    def edit_row(
        text: str | None, tree: TokenTree | None, edits: list[dict | None] | None
    ) -> tuple:
        edited, n_encoded = text or "", 0
        if tree is None or tree.chars != len(edited):
            tree = TokenTree.of_leaves(get_counter().leaves(edited))
            n_encoded = len(edited)
        for edit in edits or ():
            if edit is None or edit["start"] is None:
                continue
            start = min(max(edit["start"], 0), len(edited))
            end = min(max(edit["start"] + (edit["length"] or 0), start), len(edited))
            # Include one character on each side, so the edit cannot affect the region's outer pre-token boundaries.
            first, left, _ = tree.locate(start - 1)
            last, _, right = tree.locate(end)
            region = (
                edited[left:start] + (edit["replacement"] or "") + edited[end:right]
            )
            tree.replace(
                first, last, get_counter().leaves(region, slots=last - first + 1)
            )
            edited = edited[:left] + region + edited[right:]
            n_encoded = n_encoded + len(region)
        return (
            edited if edited or text is not None else None,
            tree.tokens,
            tree.as_row(),
            n_encoded,
        )

    def edit_batch(texts: pa.Array, trees: pa.Array, edits: pa.Array) -> Sequence:
        return list(
            zip(
                *map(
                    edit_row,
                    texts.to_pylist(),
                    _deserialize_trees(trees),
                    edits.to_pylist(),
                )
            )
        )

    inputs = ["text", "token_tree", col("edits").cast(EDITS_TYPE)]
    return add_arrow_columns(
        docs,
        edit_batch,
        inputs,
        f"text string, n_tokens bigint, {_TREE_SCHEMA}, n_chars_encoded bigint",
    )


class TokenTree:
    """Segment tree of character and token counts in heap order: node 1 is the root, and leaves fill the second half."""

    def __init__(self, nodes: np.ndarray):
        self.nodes = nodes

    @classmethod
    def of_leaves(cls, leaves: Sequence[Sequence[int]]) -> "TokenTree":
        width = 1 << (len(leaves) - 1).bit_length()
        nodes = np.zeros((2 * width, 2), np.int32)
        nodes[width : width + len(leaves)] = leaves
        tree = cls(nodes)
        tree._sum_above(0, len(leaves) - 1)
        return tree

    @property
    def chars(self) -> int:
        return int(self.nodes[1, 0])

    @property
    def tokens(self) -> int:
        return int(self.nodes[1, 1])

    def as_row(self) -> tuple[np.ndarray, np.ndarray]:
        return self.nodes[:, 0], self.nodes[:, 1]

    def locate(self, position: int) -> tuple[int, int, int]:
        """Return the index, start offset and end offset of the leaf containing `position`, clamped to the text."""
        position = max(min(position, self.chars - 1), 0)
        chars = self.nodes[:, 0]
        width = len(self.nodes) // 2
        node, start = 1, 0
        while node < width:
            node *= 2
            if position >= start + chars[node]:
                node, start = node + 1, start + int(chars[node])
        return node - width, start, start + int(chars[node])

    def replace(self, first: int, last: int, leaves: Sequence[Sequence[int]]) -> None:
        """Replace leaves `first` through `last`, rebuilding the tree if the new leaves do not fit in that range."""
        current_leaves = self.nodes[len(self.nodes) // 2 :]
        if len(leaves) > last - first + 1:
            spliced = np.concatenate(
                [current_leaves[:first], leaves, current_leaves[last + 1 :]]
            )
            self.nodes = TokenTree.of_leaves(spliced[spliced[:, 0] > 0]).nodes
        else:
            current_leaves[first : last + 1] = 0
            current_leaves[first : first + len(leaves)] = leaves
            self._sum_above(first, last)

    def _sum_above(self, first: int, last: int) -> None:
        nodes, width = self.nodes, len(self.nodes) // 2
        first = (first + width) // 2
        last = (last + width) // 2
        while first:
            nodes[first : last + 1] = (
                nodes[2 * first : 2 * last + 2 : 2]
                + nodes[2 * first + 1 : 2 * last + 2 : 2]
            )
            first, last = first // 2, last // 2


class _LeafCounter:
    """Splits text into leaves at pre-token boundaries and counts the tokens in each."""

    def __init__(self, rank_file: bytes, leaf_chars: int):
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file.splitlines())
        }
        encoding = tiktoken.Encoding(
            "pre-token", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={}
        )
        self.tokens_in = BoundedCache(
            lambda pre_token: len(encoding.encode_ordinary(pre_token))
        ).__getitem__
        self.pre_tokens = regex.compile(PRE_TOKEN).findall
        self.next_seam = regex.compile(_BEFORE_BOUNDARY).search
        self.leaf_chars = leaf_chars

    def leaves(self, text: str, slots: int = 1) -> list[tuple[int, int]]:
        """Return character and token counts per leaf. The target leaf size grows up to 4x to fit within `slots`."""
        chars_per_slot = -(-len(text) // slots)
        leaf_size = max(
            (
                chars_per_slot
                if chars_per_slot <= 4 * self.leaf_chars
                else self.leaf_chars
            ),
            1,
        )
        offsets = [0]
        while boundary := self.next_seam(text, offsets[-1] + leaf_size - 1):
            offsets.append(boundary.end())
        return [
            (end - start, sum(map(self.tokens_in, self.pre_tokens(text[start:end]))))
            for start, end in pairwise([*offsets, len(text)])
        ]


def _get_counter_factory(df: DataFrame, ranks_path: str | None, leaf_chars: int):
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)
    return cache_per_worker(
        df.sparkSession, _LeafCounter, read_file(df.sparkSession, path), leaf_chars
    )


def _deserialize_trees(serialized: pa.StructArray) -> list[TokenTree | None]:
    chars, tokens = serialized.flatten()
    nodes = np.stack(
        [pc.list_flatten(counts).to_numpy() for counts in (chars, tokens)], axis=1
    )
    offsets = np.cumsum([0, *pc.list_value_length(chars).fill_null(0).to_pylist()])
    return [
        TokenTree(nodes[start:end]) if end > start else None
        for start, end in pairwise(offsets)
    ]
