"""Test Spark-native counts against a Python reference, and learned rules on held-out rows."""

import random
import re
from collections import Counter

from chokepoint.llm.quality_rules import (
    Condition,
    apply_rules,
    format_rule,
    learn_rules,
    compute_document_metrics,
)
from chokepoint.session import stage
from tests.llm.samples import (
    TEXT_SCHEMA,
    create_corpus_df,
    generate_low_quality_text,
    generate_prose,
    columns_preserved,
    with_edge_case_rows,
)
from tests.support import assert_rows, create_df

LABELLED_SCHEMA = f"{TEXT_SCHEMA}, quality int"
COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_quality_counts(text):
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.encode().split(b"\n") if line.split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_with_edge_case_rows_and_conflicting_columns(spark):
    rng, fragments = random.Random(3), ["a ", "b ", "ab ", "#", "🌾", "\n", " \n", "\r"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(70))) for _ in range(200)]
    rows = with_edge_case_rows([*texts, "a a a a", "again " * 20_000])
    metrics_df = compute_document_metrics(
        create_corpus_df(spark, rows, "n_words", "_words", "_trigrams", "words", "a.b")
    )
    assert_rows(
        metrics_df.select("doc_id", *COUNT_COLUMNS),
        [(doc_id, *reference_quality_counts(text or "")) for doc_id, text in rows],
    )
    assert columns_preserved(
        apply_rules(metrics_df, [(Condition("words", "<", 99),)]),
        "_words",
        "_trigrams",
        "words",
        "a.b",
    )


def test_base_rule_boundaries_and_learned_rule_precedence(spark):
    def make_text(num_distinct, num_repeated=0):
        return " ".join(
            [*(f"w{n}" for n in range(num_distinct)), *["again"] * num_repeated]
        )

    rules = [
        (Condition("words", ">=", 80), Condition("words", "<", 90)),
        (Condition("words", ">=", 70),),
    ]
    cases = {
        make_text(49): (True, None, False),
        make_text(25, 25): (False, None, True),
        make_text(25, 26): (True, None, False),
        make_text(80): (False, "words >= 80 AND words < 90", False),
        make_text(90): (False, "words >= 70", False),
        None: (True, None, False),
    }
    result_df = apply_rules(
        compute_document_metrics(create_corpus_df(spark, enumerate(cases), "kept")),
        rules,
    )
    assert_rows(
        result_df.select("text", "base_failed", "failed_rule", "kept"),
        [(text, *cases[text]) for text in cases],
    )


def test_rules_learned_from_noisy_labels_classify_held_out_documents(spark):
    rows = [
        (
            (n, generate_prose(n, 60 + n % 90), 1)
            if n % 4
            else (n, generate_low_quality_text(n, 60 + n % 90), 0)
        )
        for n in range(600)
    ]
    # Deliberately flip or null out a few training labels to simulate label noise.
    rows = [
        (n, text, {0: 1 - label, 1: None}.get(n % 37, label) if n < 450 else label)
        for n, text, label in rows
    ]
    metrics_df = stage(
        compute_document_metrics(
            create_corpus_df(spark, rows, "bad", "growing", columns=LABELLED_SCHEMA)
        )
    )
    rules = learn_rules(metrics_df.filter("doc_id < 450"))
    assert (
        apply_rules(metrics_df.filter("doc_id >= 450"), rules)
        .filter("int(kept) != quality")
        .isEmpty()
    )


def test_learns_conjunctive_and_single_condition_rules(spark):
    grid = [
        (symbols, digits)
        for symbols in range(0, 100, 10)
        for digits in range(0, 100, 10)
    ] * 6
    rows = [
        (n, *cell, int(not (cell[0] >= 50 and cell[1] < 50 or cell[1] >= 90)))
        for n, cell in enumerate(grid)
    ]
    metrics_df = create_df(
        spark, "doc_id bigint, n_symbols bigint, n_digits bigint, quality int", rows
    ).selectExpr(
        "*",
        "1000 word_chars",
        "100 n_words",
        "1 n_lines",
        "0 n_capitals",
        "0 n_dup_lines",
        "0 n_repeat_words",
    )
    assert {format_rule(sorted(rule)) for rule in learn_rules(metrics_df)} == {
        "digits_per_1000_chars < 45 AND symbols_per_1000_chars >= 45",
        "digits_per_1000_chars >= 85",
    }


def test_empty_input_returns_no_rules_and_no_rows(spark):
    metrics_df = compute_document_metrics(
        create_corpus_df(spark, [], columns=LABELLED_SCHEMA)
    )
    assert learn_rules(metrics_df) == [] and apply_rules(metrics_df, []).isEmpty()


def test_rule_filter_plan_tokenizes_once_without_python_udfs_or_shuffle(spark, capsys):
    docs_df = stage(create_corpus_df(spark, [(1, "text")]))
    apply_rules(
        compute_document_metrics(docs_df), [(Condition("words", "<", 99),)]
    ).filter("kept").select("text").explain()
    plan = capsys.readouterr().out
    assert (
        not re.search("Python|Arrow|Exchange", plan)
        and plan.count("regexp_extract_all") == 1
    )
