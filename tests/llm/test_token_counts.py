"""Test incrementally updated token counts against a full re-encoding of the edited text."""

import base64
import os
import random
from pathlib import Path

import pytest
import tiktoken
from pyspark.sql.functions import col, lit, when

from chokepoint.llm.token_counts import (
    DEFAULT_RANKS,
    EDITS_TYPE,
    PRE_TOKEN,
    apply_edits,
    count_tokens,
)
from chokepoint.session import stage
from tests.llm.samples import (
    TEXT_SCHEMA,
    create_corpus_df,
    generate_prose,
    columns_preserved,
    with_edge_case_rows,
)
from tests.support import assert_rows, collect_tuples

EDITED_TEXT_SCHEMA = f"{TEXT_SCHEMA}, edits {EDITS_TYPE}"
FRAGMENTS = [
    *"as1.' \n",
    "  ",
    "'ll",
    "'re",
    "l",
    "the",
    "é",
    " ",
    "\x1c",
    "小",
    "🌾",
    "²",
]


@pytest.fixture(scope="module")
def tokens():
    lines = Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "whole", pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: len(encoding.encode_ordinary(text or ""))


def test_handles_edge_case_rows_and_conflicting_columns(spark, tokens):
    rows = with_edge_case_rows(
        [generate_prose(1, 300, "bb"), "小麦" * 3000, " " * 5000]
    )
    counts_df = count_tokens(
        create_corpus_df(spark, rows, "n_tokens", "token_tree", "_found", "a.b")
    )
    assert_rows(
        counts_df.select("doc_id", "n_tokens"),
        [(doc_id, tokens(text)) for doc_id, text in rows],
    )
    assert columns_preserved(counts_df, "_found", "a.b")


@pytest.mark.parametrize("leaf_chars", [1, 16, 128])
def test_counts_from_stored_tree_match_full_encoding_after_random_edits(
    spark, tokens, leaf_chars
):
    rng = random.Random(leaf_chars)
    rows = []
    expected = []

    def generate_text(lengths):
        return "".join(rng.choices(FRAGMENTS, k=rng.choice(lengths)))

    for doc_id in range(400):
        text = edited_text = generate_text([0, 3, 40, 300])
        edits = [
            (
                rng.randint(0, len(text)),
                rng.choice([0, 1, 2, 50]),
                generate_text([0, 1, 1, 2, 400]),
            )
            for _ in range(4)
        ]
        for start, length, replacement in edits * 2:
            edited_text = (
                edited_text[:start] + replacement + edited_text[start + length :]
            )
        rows.append((doc_id, text, edits))
        expected.append((doc_id, edited_text, tokens(edited_text)))
    docs_df = count_tokens(
        create_corpus_df(spark, rows, columns=EDITED_TEXT_SCHEMA), leaf_chars=leaf_chars
    )
    for _ in range(2):
        docs_df = stage(apply_edits(docs_df, leaf_chars=leaf_chars))
    assert_rows(docs_df.select("doc_id", "text", "n_tokens"), expected)


def test_small_edit_to_long_text_reencodes_few_characters(spark, tokens):
    text = generate_prose(1, 30_000)
    edited_df = apply_edits(
        count_tokens(
            create_corpus_df(
                spark,
                [(1, text, [(70_000, 5, "new words")])],
                columns=EDITED_TEXT_SCHEMA,
            )
        )
    )
    ((token_count, chars_encoded),) = collect_tuples(
        edited_df.select("n_tokens", "n_chars_encoded")
    )
    assert (
        token_count == tokens(f"{text[:70_000]}new words{text[70_005:]}")
        and chars_encoded < 400
    )


@pytest.mark.parametrize("has_trees", [True, False])
def test_handles_edge_case_edits(spark, tokens, has_trees):
    cases = [
        ("some text", None, "some text"),
        (
            "some text",
            [None, (None, 3, "x"), (4, None, None), (2, -5, "")],
            "some text",
        ),
        ("some text", [(-3, 4, "S"), (99, 99, "!")], "Some text!"),
        ("some text", [(0, 0, "b"), (0, 0, "a")], "absome text"),
        ("some text", [(0, 2**62, "")], ""),
        (None, [(0, 1, "")], None),
        (None, [(5, 0, "new")], "new"),
    ]
    counts_df = count_tokens(
        create_corpus_df(
            spark,
            [(n, *case[:2]) for n, case in enumerate(cases)],
            columns=EDITED_TEXT_SCHEMA,
        )
    )
    edited_df = apply_edits(
        counts_df.withColumn("token_tree", when(lit(has_trees), col("token_tree")))
    )
    assert_rows(
        edited_df.select("doc_id", "text", "n_tokens"),
        [(n, text, tokens(text)) for n, (*_, text) in enumerate(cases)],
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(
        apply_edits(
            count_tokens(create_corpus_df(spark, [], columns=EDITED_TEXT_SCHEMA))
        ),
        [],
    )
