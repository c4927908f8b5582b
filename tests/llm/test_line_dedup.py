"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import itertools
import random
from functools import cache

import numpy as np
import pytest

from chokepoint.llm.line_dedup import dedup_lines, variant_keys, is_within_edit_distance
from chokepoint.llm.text import WHITE_SPACE, code_points
from tests.llm.samples import (
    create_corpus_df,
    generate_prose,
    columns_preserved,
    with_edge_case_rows,
)
from tests.support import assert_rows


def within_edit_distance(one, other, max_edits):
    if abs(len(one) - len(other)) > max_edits or not max_edits:
        return one == other
    prefix_len = next(
        (n for n, (a, b) in enumerate(zip(one, other)) if a != b),
        min(len(one), len(other)),
    )
    return any(
        within_edit_distance(
            one[prefix_len + a :], other[prefix_len + b :], max_edits - 1
        )
        for a, b in ((1, 1), (0, 1), (1, 0))
    )


def reference_line_dedup(rows, max_edits, min_length):
    def split_lines(doc_id, text):
        trimmed = (
            []
            if None in (doc_id, text)
            else [line.strip(WHITE_SPACE) for line in text.split("\n")]
        )
        return [
            ((doc_id, line_number), line)
            for line_number, line in enumerate(trimmed)
            if line
        ]

    def is_duplicate(one, other):
        return within_edit_distance(
            one, other, max_edits if min(len(one), len(other)) >= min_length else 0
        )

    by_length = itertools.groupby(
        sorted(
            (len(line), pos, line) for row in rows for pos, line in split_lines(*row)
        ),
        lambda x: x[0],
    )
    by_length = {length: [entry[1:] for entry in group] for length, group in by_length}
    for doc_id, text in rows:
        removed = [
            pos[1]
            for pos, line in split_lines(doc_id, text)
            if any(
                other_pos < pos and is_duplicate(line, other)
                for length in range(len(line) - max_edits, len(line) + max_edits + 1)
                for other_pos, other in by_length.get(length, ())
            )
        ]
        yield doc_id, text and "\n".join(
            line for n, line in enumerate(text.split("\n")) if n not in removed
        ), removed


@cache
def distance(one, other):
    if not (one and other):
        return len(one + other)
    substitution_cost = distance(one[1:], other[1:]) + (one[0] != other[0])
    return min(
        substitution_cost, distance(one[1:], other) + 1, distance(one, other[1:]) + 1
    )


@pytest.mark.parametrize("edits", [1, 2])
def test_lines_share_variant_key_iff_within_edit_distance(edits):
    lines = [
        "".join(chars)
        for length in range(6)
        for chars in itertools.product("a\0", repeat=length)
    ]
    variants = {
        line: set(np.concatenate(list(variant_keys(code_points(line), edits))))
        for line in lines
    }
    for one, other in itertools.combinations(lines, 2):
        is_match = is_within_edit_distance(code_points(one), code_points(other), edits)
        assert (
            bool(variants[one] & variants[other])
            == is_match
            == (distance(one, other) <= edits)
        ), (one, other)


@pytest.mark.parametrize("edits", [0, 1, 2])
def test_matches_brute_force_on_many_similar_lines(spark, edits):
    rng = random.Random(edits)
    lines = [
        "".join(rng.choices("abé🌾"[: 2 + edits], k=rng.randint(3, 8)))
        for _ in range(400)
    ]
    rows = [(doc_id, "\n".join(lines[doc_id::80])) for doc_id in range(80)]
    assert_rows(
        dedup_lines(create_corpus_df(spark, rows), edits, min_length=5),
        reference_line_dedup(rows, edits, 5),
    )


def test_handles_edge_cases_and_column_name_collisions(spark):
    notice = "Copyright 2021 by Example Mills"
    long_line = generate_prose(1, 100_000).replace("\n", " ")
    texts = [
        f"{notice}\nshort a\n\n{notice}\n\n{long_line}",
        f"  {notice}\r\nshort b\nshort a\n{notice.replace('21', '22')}\n{notice.replace('21', '99')}",
        f"{notice}.\n{notice[1:]}\n{long_line[:5000]}x{long_line[5000:]}",
    ]
    rows = with_edge_case_rows(texts)
    extra_columns = ("line", "lines", "key", "part", "_found", "a.b")
    result = dedup_lines(create_corpus_df(spark, rows, "Removed_Lines", *extra_columns))
    expected = list(reference_line_dedup(rows, 1, 16))
    assert [removed for *_, removed in expected[:3]] == [[3], [0, 2, 3], [0, 1, 2]]
    assert_rows(result.select("doc_id", "text", "removed_lines"), expected)
    assert columns_preserved(result, *extra_columns)


def test_line_removal_does_not_affect_other_text_with_same_id(spark):
    rows = [
        (1, "the line that came first of all"),
        (2, "the line that came first of all!"),
        (2, "another one\n"),
    ]
    assert_rows(
        dedup_lines(create_corpus_df(spark, rows)),
        [(*rows[0], []), (2, "", [0]), (*rows[2], [])],
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(dedup_lines(create_corpus_df(spark, [])), [])
