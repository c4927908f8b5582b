"""Test language identification on unseen texts and against a naive Bayes reference without feature hashing."""

import math
import re
from collections import Counter

import pytest

from chokepoint.llm.language import NgramHasher, fit_language_model, identify_languages
from tests.llm.samples import (
    create_corpus_df,
    generate_prose,
    columns_preserved,
    with_edge_case_rows,
)
from tests.support import assert_rows, collect_tuples

LABELLED_SCHEMA = "text string, lang string"
LANGUAGES = ("aa", "bb", "cc")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_prose(n, 60, language), language)
        for n in range(20)
        for language in LANGUAGES
    ]
    return fit_language_model(
        create_corpus_df(
            spark,
            [*rows, (None, "dd"), ("no label", None), ("", "aa")],
            "count",
            columns=LABELLED_SCHEMA,
        )
    )


def test_classifies_short_unseen_texts(spark, model):
    rows = [
        (generate_prose(f"unseen{n}", 3, language).upper(), language)
        for n in range(50)
        for language in LANGUAGES
    ]
    assert (
        identify_languages(
            create_corpus_df(spark, rows, columns=LABELLED_SCHEMA), model
        )
        .filter("lang_pred != lang")
        .isEmpty()
    )


def test_scores_match_naive_bayes_posteriors(spark):
    def extract_ngrams(text):
        padded = f" {' '.join(re.findall('[a-z]+', text.lower()))} "
        return [
            padded[start : start + length]
            for length in (1, 2, 3)
            for start in range(len(padded) - length + 1)
        ]

    rows = [("abba cab", "x"), ("abba cab", "x"), ("bad, dab!", "y")]
    texts = ["Ab", "b-a-d", "cd", "zz", "dab 42 cab"]
    counts = {
        "x": Counter(extract_ngrams(rows[0][0]) * 2),
        "y": Counter(extract_ngrams(rows[2][0])),
    }
    vocab, expected = {*counts["x"], *counts["y"]}, []
    for text in texts:
        features = [ngram for ngram in extract_ngrams(text) if ngram in vocab]
        joint_probs = {
            language: prior
            * math.prod(
                (freqs[ngram] + 1) / (freqs.total() + len(vocab)) for ngram in features
            )
            for (language, freqs), prior in zip(counts.items(), (2, 1))
        }
        expected.append(
            (
                text,
                max(joint_probs, key=joint_probs.get),
                pytest.approx(
                    max(joint_probs.values()) / sum(joint_probs.values()), rel=1e-5
                ),
            )
        )
    model = fit_language_model(
        create_corpus_df(spark, rows, columns=LABELLED_SCHEMA), smoothing=1.0
    )
    actual = collect_tuples(
        identify_languages(create_corpus_df(spark, enumerate(texts)), model)
    )
    assert [row[1:] for row in sorted(actual)] == expected


def test_handles_edge_cases_and_column_name_collisions(spark, model):
    rows = with_edge_case_rows([generate_prose(1, 5, "bb"), generate_prose(1, 5, "cc")])
    result = identify_languages(
        create_corpus_df(spark, rows, "SCORE", "lang", "_found", "a.b"), model
    )
    actual = collect_tuples(result.select("text", "lang_pred", "score"))
    assert len(actual) == len(rows) and len(set(actual)) == len(
        {text for _, text in rows}
    )
    for text, language, score in actual:
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            (language in LANGUAGES and 1 / 3 <= score <= 1)
            if has_letter
            else (language, score) == ("und", 0)
        )
    assert columns_preserved(result, "lang", "_found", "a.b")


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], ("und", 0)),
        ([("same", "b"), ("same", "a")], ("a", 0.5)),
        ([("42", "a")], ("a", 1)),
    ],
    ids=["nothing learned", "a tie", "no n-grams learned"],
)
def test_handles_degenerate_training_data(spark, rows, expected):
    model = fit_language_model(create_corpus_df(spark, rows, columns=LABELLED_SCHEMA))
    assert_rows(
        identify_languages(create_corpus_df(spark, [(1, "same")]), model),
        [(1, "same", *expected)],
    )


def test_empty_input_returns_no_rows(spark, model):
    assert_rows(identify_languages(create_corpus_df(spark, []), model), [])


def test_rejects_matrix_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="languages"):
        fit_language_model(
            create_corpus_df(
                spark, [("text", str(n)) for n in range(17)], columns=LABELLED_SCHEMA
            ),
            NgramHasher(bits=20),
        )
