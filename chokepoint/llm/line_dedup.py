"""Exact and fuzzy line deduplication using a deletion-neighborhood join."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    arrays_zip,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    get,
    inline,
    lit,
    octet_length,
    posexplode,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from chokepoint.llm.frames import (
    add_arrow_columns,
    join_annotations,
    disable_broadcast,
    materialize_and_free_shuffles,
    text_hash_key,
)
from chokepoint.llm.key_join import build_entries, link_equal_keys
from chokepoint.llm.text import WHITE_SPACE, code_points, splitmix64
from chokepoint.operators.cleaning import with_non_null_column

_POSITION_COLUMNS = ["doc_id", "part"]


def dedup_lines(docs: DataFrame, max_edits: int = 1, min_length: int = 16) -> DataFrame:
    """Remove each line of `text` that is within `max_edits` single-character edits of an earlier line.

    Adds `removed_lines`, the zero-based numbers of the removed lines. Lines are split on line feeds, trimmed for
    comparison, and ordered by `doc_id`, then line number. Matching runs against the original input, so a removed line
    still causes later matches to be removed. Lines must match exactly unless both have at least `min_length`
    characters. A line of n characters has about (2n) ** max_edits variants, so `max_edits` above 1 is only practical
    for corpora of short lines.

    Blank lines, null texts and rows with a null ID are excluded from matching and left unchanged. A text with all its
    lines removed becomes an empty string. Lines with the same ID and line number are not deduplicated against each
    other, so duplicate rows get the same result. Empty input produces empty output.
    """
    if not 0 <= max_edits < min_length:
        raise ValueError("max_edits must be at least 0 and less than min_length")
    texts = docs.select("doc_id", "text").dropna()
    line = col("line")
    fingerprints = _explode_lines(texts).select(
        *_POSITION_COLUMNS,
        "text_hash",
        struct(xxhash64(line), xxhash64(lit(1), line)).alias("digest"),
        when(F.length(line) >= min_length, _segment_keys(line, max_edits)).alias(
            "segments"
        ),
    )
    lines = materialize_and_free_shuffles(fingerprints)
    first_occurrence = F.min(struct(*_POSITION_COLUMNS, "segments")).alias("first")
    distinct_lines = materialize_and_free_shuffles(
        lines.groupBy("digest").agg(first_occurrence, count("*").alias("copies"))
    )

    originals = distinct_lines.filter("copies > 1").select(
        "digest", struct("first.doc_id", "first.part").alias("first")
    )
    duplicates = (
        lines.join(originals, "digest")
        .filter(struct(*_POSITION_COLUMNS) > col("first"))
        .select(*_POSITION_COLUMNS, "text_hash")
    )
    if max_edits:
        candidates = _find_candidate_lines(
            texts, distinct_lines.select("first.*"), max_edits
        )
        duplicates = duplicates.union(_find_near_duplicate_lines(candidates, max_edits))
    removals = duplicates.groupBy(struct("doc_id", "text_hash").alias("key"))
    removals = materialize_and_free_shuffles(
        removals.agg(sort_array(collect_set("part")).alias("lines"))
    )

    def build_output_columns(removal: Column) -> dict[str, Column]:
        removed_lines = removal["lines"]
        return {
            "text": when(removed_lines.isNull(), col("text")).otherwise(
                _remove_lines(col("text"), removed_lines)
            ),
            "removed_lines": coalesce(removed_lines, array().cast("array<int>")),
        }

    return join_annotations(docs, removals, text_hash_key(), build_output_columns)


def variant_keys(
    chars: np.ndarray, max_edits: int, offset: int = 0
) -> Iterator[np.ndarray]:
    """Yield the hashes of a line's deletion neighborhood in batches.

    A variant is the line with `max_edits` marked gaps, each of which deletes zero or one character. Two lines share a
    variant if and only if they are within `max_edits` edits. Without the gap markers, lines at twice that distance
    would also share variants, and the earliest line with a variant could not represent the others. Each variant's hash
    is the sum of its (position, character) hashes.
    """
    positions = np.arange(offset + 1, offset + 1 + len(chars), dtype=np.uint64) << 32
    prefix_sums = np.insert(np.cumsum(splitmix64(positions | chars)), 0, 0)
    if max_edits == 1:
        shifted_sums = np.insert(
            np.cumsum(splitmix64((positions + (1 << 32)) | chars)), 0, 0
        )
        yield np.concatenate(
            [
                prefix_sums[:-1] + (prefix_sums[-1] - prefix_sums[1:]),
                prefix_sums + (shifted_sums[-1] - shifted_sums),
            ]
        )
        return
    for gap in range(len(chars) + 1):
        for suffix_start in range(gap, min(gap + 1, len(chars)) + 1):
            for keys in variant_keys(
                chars[suffix_start:], max_edits - 1, offset + gap + 1
            ):
                yield keys + prefix_sums[gap]


def is_within_edit_distance(
    left: np.ndarray, right: np.ndarray, max_edits: int
) -> bool:
    """Return whether the edit distance between two lines is at most `max_edits`.

    Used instead of Spark's `levenshtein`, which takes quadratic time on long lines.
    """
    shorter_length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:shorter_length] != right[:shorter_length])
    if not len(mismatches):
        return abs(len(left) - len(right)) <= max_edits
    left = left[mismatches[0] :]
    right = right[mismatches[0] :]
    suffix_pairs = (left[1:], right[1:]), (left[1:], right), (left, right[1:])
    return max_edits > 0 and any(
        is_within_edit_distance(*pair, max_edits - 1) for pair in suffix_pairs
    )


def _with_text_hash(texts: DataFrame) -> DataFrame:
    """Add `text_hash` so that it is evaluated once per text rather than once per exploded line."""
    return with_non_null_column(texts, "text_hash", xxhash64("text"))


def _explode_lines(texts: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with the trimmed `line` and its line number as `part`."""
    lines = _with_text_hash(texts).select(
        "doc_id", "text_hash", posexplode(split("text", "\n")).alias("part", "line")
    )
    return lines.withColumn("line", btrim("line", lit(WHITE_SPACE))).filter(
        col("line") != ""
    )


def _segment_keys(line: Column, max_edits: int) -> Column:
    """Build blocking keys such that any two lines within `max_edits` edits share at least one.

    If the shorter line is split into `max_edits` + 1 segments, at least one is unedited. That segment appears in the
    longer line at a shift bounded by the number of edits before and after it.
    """
    keys = []
    for length_diff in range(max_edits + 1):
        length = F.length(line) - length_diff
        for segment in range(max_edits + 1):
            start, end = (
                floor(length / (max_edits + 1) * boundary).cast("int")
                for boundary in (segment, segment + 1)
            )
            segments_after = max_edits - segment
            for shift in range(
                max(-segment, length_diff - segments_after),
                min(segment, length_diff + segments_after) + 1,
            ):
                keys.append(
                    xxhash64(
                        length,
                        lit(segment),
                        substring(line, start + shift + 1, end - start),
                    )
                )
    return array(*keys)


def _find_candidate_lines(
    texts: DataFrame, first_occurrences: DataFrame, max_edits: int
) -> DataFrame:
    """Return the distinct lines that share a segment key with another line. No other line can have a near duplicate."""
    segments = first_occurrences.select(
        *_POSITION_COLUMNS, explode(array_distinct("segments")).alias("segment")
    )

    def build_segment_entries(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        yield build_entries(
            *(batch[name].to_numpy() for name in ("segment", *_POSITION_COLUMNS))
        )

    matches = link_equal_keys(
        segments,
        build_segment_entries,
        first_occurrences.count() * (max_edits + 1) ** 2,
    )
    matched_positions = matches.selectExpr(
        "stack(2, doc_id, part, earlier_doc_id, earlier_part) AS (doc_id, part)"
    )
    line_numbers_by_doc = matched_positions.groupBy("doc_id").agg(
        collect_set(col("part").cast("int")).alias("parts")
    )
    candidate_docs = disable_broadcast(texts).join(line_numbers_by_doc, "doc_id")
    selected_lines = inline(
        arrays_zip(
            col("parts").alias("part"),
            _select_lines(col("text"), col("parts")).alias("line"),
        )
    )
    lines = (
        _with_text_hash(candidate_docs)
        .select("doc_id", "text_hash", selected_lines)
        .dropna()
    )
    return materialize_and_free_shuffles(
        lines.withColumn("line", btrim("line", lit(WHITE_SPACE))).distinct()
    )


def _find_near_duplicate_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return lines that share a variant with an earlier line and are verified to be within `max_edits` edits of it."""

    def build_variant_entries(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for doc_id, line_number, line in zip(*batch.to_pydict().values()):
            for keys in variant_keys(code_points(line), max_edits):
                yield build_entries(keys, doc_id, line_number)

    def verify_pairs(*line_columns: pa.Array) -> tuple[list[bool]]:
        pairs = zip(*(map(code_points, column.to_pylist()) for column in line_columns))
        return ([is_within_edit_distance(*pair, max_edits) for pair in pairs],)

    estimated_variants = (
        lines.agg(F.sum(F.pow(2.0 * F.length("line") + 1, max_edits))).first()[0] or 0
    )
    # Variants are many times larger than the lines, so use more partitions than the input size alone would suggest.
    num_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = lines.select(*_POSITION_COLUMNS, "line").repartition(
        num_partitions, *_POSITION_COLUMNS
    )
    matches = link_equal_keys(repartitioned, build_variant_entries, estimated_variants)
    matches = materialize_and_free_shuffles(
        matches.filter("doc_id != earlier_doc_id OR part != earlier_part")
    )
    lines = disable_broadcast(lines)
    earlier_lines = lines.selectExpr(
        "doc_id AS earlier_doc_id", "part AS earlier_part", "line AS earlier_line"
    )
    pairs = lines.join(
        matches.join(earlier_lines, ["earlier_doc_id", "earlier_part"]),
        _POSITION_COLUMNS,
    )
    verified = add_arrow_columns(
        pairs, verify_pairs, ["line", "earlier_line"], "is_near boolean"
    )
    return verified.filter("is_near").select(*_POSITION_COLUMNS, "text_hash")


def _select_lines(text: Column, line_numbers: Column) -> Column:
    """Select lines by number. The single-element array ensures the text is split once, not once per line number."""
    return transform(
        array(split(text, "\n")),
        lambda lines: transform(line_numbers, lambda index: get(lines, index)),
    )[0]


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    last_index = octet_length(text) - octet_length(replace(text, lit("\n")))
    return array_join(
        _select_lines(text, array_except(sequence(lit(0), last_index), line_numbers)),
        "\n",
    )
