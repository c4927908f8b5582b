"""Test substring deduplication against a brute-force sliding-window reference."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chokepoint.llm.substring_dedup import dedup_substrings, find_repeated_spans
from tests.llm.samples import (
    create_corpus_df,
    generate_prose,
    columns_preserved,
    with_edge_case_rows,
    generate_words,
)
from tests.support import assert_rows, collect_tuples

SMALL_VOCAB_SEQUENCES = st.lists(st.sampled_from([b"a", b"b"]), max_size=60)


def sliding_windows(sequence, width):
    return [
        tuple(sequence[start : start + width])
        for start in range(len(sequence) - width + 1)
    ]


def reference_substring_dedup(rows, width):
    tokenized_rows = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_occurrence = {}
    for doc_id, sequence in sorted(row for row in tokenized_rows if row[0] is not None):
        for start, window in enumerate(sliding_windows(sequence, width)):
            first_occurrence.setdefault(window, (doc_id, start))
    for doc_id, sequence in tokenized_rows:
        windows = [] if doc_id is None else enumerate(sliding_windows(sequence, width))
        removed_positions = {
            start + offset
            for start, window in windows
            if first_occurrence[window] < (doc_id, start)
            for offset in range(width)
        }
        yield doc_id, [
            word for pos, word in enumerate(sequence) if pos not in removed_positions
        ], len(sequence), len(removed_positions)


def collect_tokenized_rows(df):
    rows = collect_tuples(df.select("doc_id", "text", "n_words", "n_removed"))
    return [
        (doc_id, (text or "").encode().split(), *counts)
        for doc_id, text, *counts in rows
    ]


@settings(max_examples=400, deadline=None)
@given(SMALL_VOCAB_SEQUENCES, st.none() | SMALL_VOCAB_SEQUENCES, st.integers(1, 10))
def test_spans_cover_exactly_the_repeated_windows(target, reference, width):
    target_windows = sliding_windows(target, width)
    repeated_starts = [
        pos
        for pos, window in enumerate(target_windows)
        if window
        in (
            target_windows[:pos]
            if reference is None
            else sliding_windows(reference, width)
        )
    ]
    covered_positions = {
        pos
        for start, end in find_repeated_spans(target, reference, width)
        for pos in range(start, end)
    }
    assert covered_positions == {
        start + offset for start in repeated_starts for offset in range(width)
    }


def test_finds_window_split_by_greedy_parse():
    target = [b"%d" % n for n in range(25)]
    assert list(
        find_repeated_spans(target, [*target[:15], b"gap", *target[5:]], 20)
    ) == [(5, 25)]


@pytest.mark.parametrize(("width", "block_words"), [(20, 256), (20, 7), (3, 16)])
def test_dedup_of_overlapping_passages_matches_reference(spark, width, block_words):
    rng = random.Random(2)
    source_words = generate_words(0, 1500)

    def sample_passage():
        start = rng.randrange(len(source_words))
        return " ".join(source_words[start : start + rng.choice([5, 19, 20, 21, 60])])

    rows = [
        (doc_id, "\n".join(sample_passage() for _ in range(5)))
        for doc_id in rng.sample(range(1000), 60)
    ]
    assert_rows(
        collect_tokenized_rows(
            dedup_substrings(create_corpus_df(spark, rows), width, block_words)
        ),
        reference_substring_dedup(rows, width),
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    passage = generate_prose(1, 20)
    texts = [
        f"{passage} first",
        f"Kept\tas  it was\n{passage}\n\nand this. ",
        "again " * 2000,
        passage.upper(),
    ]
    rows = with_edge_case_rows([*texts, generate_prose("long", 900)])
    conflicting_columns = ("spans", "key", "part", "_found", "a.b")
    result_df = dedup_substrings(
        create_corpus_df(spark, rows, "n_words", "removed_spans", *conflicting_columns)
    )
    assert_rows(collect_tokenized_rows(result_df), reference_substring_dedup(rows, 20))
    expected_row = ("Kept\tas  it was\nand this. ", [{"start": 4, "end": 24}])
    assert collect_tuples(
        result_df.filter("doc_id = -1").select("text", "removed_spans")
    ) == [expected_row, expected_row]
    assert result_df.filter("text IS NULL").count() == 1 and columns_preserved(
        result_df, *conflicting_columns
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(dedup_substrings(create_corpus_df(spark, [])), [])
