"""Substring deduplication by relative Lempel-Ziv parsing against earlier blocks of the corpus.

Documents are split into blocks that overlap by `window - 1` words, so each window is fully contained in the block where
it starts. Every block is a candidate reference for all later blocks and is indexed by its window hashes. The index
identifies the references that can supply a long factor for a block, which is then parsed against each, word by word.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    inline,
    octet_length,
    sort_array,
    struct,
    when,
)

from chokepoint.llm.frames import (
    add_arrow_columns,
    join_annotations,
    disable_broadcast,
    materialize_and_free_shuffles,
    text_hash_key,
)
from chokepoint.llm.key_join import build_entries, link_equal_keys
from chokepoint.llm.text import (
    WHITE_SPACE,
    to_utf8_bytes,
    iter_slices,
    hash_windows,
    hash_words,
)
from chokepoint.operators.cleaning import with_non_null_column

BLOCK_WORDS = 256
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

# The parser treats matches shorter than this many words as literals.
_SEED_WORDS = 6

# Only used to estimate the index size: a word plus its space is rarely shorter than this.
_BYTES_PER_WORD = 4

_IS_WORD_BYTE = np.array([chr(byte) not in WHITE_SPACE for byte in range(256)])


def dedup_substrings(
    docs: DataFrame, window: int = 20, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Remove from `text` every sequence of `window` words that also occurs earlier in the corpus.

    Occurrences are ordered by `doc_id`, then by start position. Duplicates are detected in the original input, before
    any removal. Adds `n_words` (the input word count), `n_removed`, and the disjoint `removed_spans` (zero-based,
    end-exclusive word offsets). Words are removed with their trailing whitespace; everything else is preserved.

    Null texts, texts shorter than the window and texts with a null id are unchanged. Rows with the same id do not
    precede each other, so duplicate rows get the same result. Empty input produces empty output. Matches are always
    verified before removal, so a 64-bit hash collision can at worst hide one of the two windows from the index.
    """
    if window < 1 or block_words < 1:
        raise ValueError("a window and a block need at least one word")
    texts = docs.select(col("doc_id").cast("bigint"), "text").dropna()
    spans = _find_duplicate_spans(
        texts, _find_reference_blocks(texts, window, block_words), window, block_words
    )
    spans = materialize_and_free_shuffles(
        spans.groupBy("key").agg(sort_array(collect_set("span")).alias("spans"))
    )
    annotated_df = join_annotations(
        docs, spans, text_hash_key(), lambda found: {"removed_spans": found["spans"]}
    )

    def remove_batch_spans(texts: pa.Array, spans: pa.Array) -> list:
        return list(
            zip(
                *map(
                    _remove_spans,
                    texts.cast(pa.binary()).to_pylist(),
                    spans.to_pylist(),
                )
            )
        )

    output_schema = (
        f"text string, removed_spans {SPANS_TYPE}, n_words bigint, n_removed bigint"
    )
    return add_arrow_columns(
        annotated_df, remove_batch_spans, ["text", "removed_spans"], output_schema
    )


def find_repeated_spans(
    words: list[bytes], reference: list[bytes] | None, window: int
) -> Iterator[tuple[int, int]]:
    """Yield spans covering every window of `words` that occurs in `reference` or, if that is None, earlier in `words`.

    The greedy parse takes the longest match at each step and yields each factor of at least `window` words. A duplicate
    window can also start in one factor and end in the next, so windows that cross the end of a factor are checked
    as well.
    """
    # Map each distinct word to a character so that matching becomes a substring search.
    word_to_char = dict(zip({*words, *(reference or ())}, map(chr, count())))
    target = "".join(map(word_to_char.__getitem__, words))
    source = (
        target
        if reference is None
        else "".join(map(word_to_char.__getitem__, reference))
    )
    seed_length = min(_SEED_WORDS, window)
    first_positions = {
        source[i : i + seed_length]: i for i in range(len(source) - seed_length, -1, -1)
    }

    def has_match(start: int, end: int) -> bool:
        return (
            source.find(target[start:end], 0, end - 1 if reference is None else None)
            >= 0
        )

    end = 0
    for start in range(len(target) - seed_length + 1):
        if start < end:
            continue
        match_pos = first_positions.get(target[start : start + seed_length])
        if match_pos is None or (reference is None and match_pos == start):
            continue
        end, upper_bound = start + seed_length, len(target) + 1
        while upper_bound - end > 1:
            mid = (end + upper_bound) // 2
            end, upper_bound = (
                (mid, upper_bound) if has_match(start, mid) else (end, mid)
            )
        if end - start >= window:
            yield start, end
        for window_start in range(
            max(start, end - window) + 1, min(end, len(target) - window + 1)
        ):
            if has_match(window_start, window_start + window):
                yield window_start, window_start + window


def _find_reference_blocks(
    texts: DataFrame, window: int, block_words: int
) -> DataFrame:
    """Link each block to references (earlier blocks or itself) that together contain all of its duplicate windows."""

    def iter_window_entries(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for rows in iter_slices(batch, batch["text"]):
            for doc_id, text in zip(
                rows["doc_id"].to_pylist(), to_utf8_bytes(rows["text"])
            ):
                keys = hash_windows(hash_words(text.split()), window)
                yield build_entries(keys, doc_id, np.arange(len(keys)) // block_words)

    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    return materialize_and_free_shuffles(
        link_equal_keys(texts, iter_window_entries, total_bytes // _BYTES_PER_WORD)
    )


def _find_duplicate_spans(
    texts: DataFrame, links: DataFrame, window: int, block_words: int
) -> DataFrame:
    """Parse each block against its references and return each `span`, in document word offsets, with the document `key`."""

    def extract_batch_blocks(texts: pa.Array, parts: pa.Array) -> tuple[list]:
        def extract_blocks(
            text: bytes, block_indices: list[int]
        ) -> list[tuple[int, bytes]]:
            words = text.split()
            return [
                (
                    i,
                    b" ".join(
                        words[i * block_words : (i + 1) * block_words + window - 1]
                    ),
                )
                for i in block_indices
            ]

        return (list(map(extract_blocks, to_utf8_bytes(texts), parts.to_pylist())),)

    def parse_batch(blocks: pa.Array, references: pa.Array) -> tuple[list]:
        def parse_block(block: bytes, reference: bytes | None) -> list[tuple[int, int]]:
            return _merge_spans(
                find_repeated_spans(
                    block.split(),
                    None if reference is None else reference.split(),
                    window,
                )
            )

        return (list(map(parse_block, blocks.to_pylist(), references.to_pylist())),)

    block_ids = links.selectExpr(
        "stack(2, doc_id, part, earlier_doc_id, earlier_part) AS (doc_id, part)"
    )
    linked_docs = disable_broadcast(texts).join(
        block_ids.groupBy("doc_id").agg(collect_set("part").alias("parts")), "doc_id"
    )
    blocks = add_arrow_columns(
        linked_docs,
        extract_batch_blocks,
        ["text", "parts"],
        "blocks array<struct<part: bigint, words: binary>>",
    )
    blocks = materialize_and_free_shuffles(
        with_non_null_column(blocks, "key", text_hash_key())
        .select("key", "doc_id", inline("blocks"))
        .distinct()
    )
    blocks = disable_broadcast(blocks)

    references = blocks.selectExpr(
        "doc_id AS earlier_doc_id", "part AS earlier_part", "words AS reference"
    )
    pairs = links.join(references, ["earlier_doc_id", "earlier_part"]).join(
        blocks, ["doc_id", "part"]
    )
    reference = when(
        expr("doc_id != earlier_doc_id OR part != earlier_part"), col("reference")
    )
    parsed_df = add_arrow_columns(
        pairs, parse_batch, ["words", reference], f"spans {SPANS_TYPE}"
    )
    span = struct(
        *(
            (col("part") * block_words + col(field)).alias(field)
            for field in ("start", "end")
        )
    )
    return parsed_df.select("key", "part", inline("spans")).select(
        "key", span.alias("span")
    )


def _merge_spans(spans: Iterator[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans. The input must be sorted by start offset."""
    merged = []
    for start, end in spans:
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _remove_spans(
    text: bytes | None, found: list[dict] | None
) -> tuple[bytes | None, list[tuple[int, int]], int, int]:
    """Return the text with the spans removed, the merged spans, the total word count and the removed word count."""
    if not found:
        return text, [], len((text or b"").split()), 0
    spans = _merge_spans((span["start"], span["end"]) for span in found)
    in_word = _IS_WORD_BYTE[np.frombuffer(b" " + text, np.uint8)]
    word_offsets = np.append(np.flatnonzero(in_word[1:] > in_word[:-1]), len(text))
    boundaries = [0, *word_offsets[np.ravel(spans)], len(text)]
    deduped_text = b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    return (
        deduped_text,
        spans,
        len(word_offsets) - 1,
        sum(end - start for start, end in spans),
    )
