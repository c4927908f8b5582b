"""Test boosted trees on held-out rows and check vectorized predictions against per-tree traversal."""

import math

import numpy as np
import pytest

from chokepoint.llm.boosting import BoostingParams, fit_boosted_trees
from chokepoint.llm.quality_classifier import (
    FEATURE_NAMES,
    extract_features,
    fit_quality_model,
    score_quality,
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
from tests.support import assert_rows, collect_tuples

LABELLED_SCHEMA = f"{TEXT_SCHEMA}, quality int"


@pytest.fixture(scope="module")
def described(spark):
    rows = [
        (
            (n, generate_prose(n, 20 + n % 90), 1)
            if n % 4
            else (n, generate_low_quality_text(n, 20 + n % 90), 0)
        )
        for n in range(400)
    ]
    return stage(
        extract_features(
            create_corpus_df(
                spark,
                [*rows, (None, "no id", 1), (-1, None, None)],
                columns=LABELLED_SCHEMA,
            )
        )
    )


def test_trees_learn_feature_interaction_and_match_reference_traversal():
    rows = np.random.default_rng(0).uniform(-1, 1, (3000, 3)).round(1)
    labels = ((rows[:, 0] > 0.2) ^ (rows[:, 1] > -0.3)).astype(int)
    model = fit_boosted_trees(rows[:2000], labels[:2000], BoostingParams(trees=30))
    assert np.mean((model.probability(rows[2000:]) > 0.5) == labels[2000:]) > 0.99
    for row, probability in zip(rows[:20], model.probability(rows[:20])):
        margin = model.bias
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        assert probability == pytest.approx(1 / (1 + math.exp(-margin)))


def test_identical_rows_with_mixed_labels_predict_base_rate():
    model = fit_boosted_trees(np.ones((100, 2)), np.arange(100) < 30)
    assert model.probability(np.ones((1, 2))) == pytest.approx([0.3], abs=0.005)


def test_features_match_hand_computed_values(spark):
    ((features,),) = collect_tuples(
        extract_features(
            create_corpus_df(spark, [(1, "Aa b b 1$.\n\nAa b b 1$.")])
        ).select("statistics")
    )
    expected = [
        22,
        8 / 22,
        2 / 22,
        2 / 22,
        2 / 22,
        2 / 22,
        8,
        14 / 8,
        3 / 8,
        4 / 8,
        2 / 8,
        2 / 8,
        2,
        4,
        1 / 2,
        1,
    ]
    assert dict(zip(FEATURE_NAMES, features, strict=True)) == dict(
        zip(FEATURE_NAMES, expected)
    )


def test_model_fit_on_capped_sample_is_accurate_and_independent_of_partitioning(
    described,
):
    train_df = described.filter("doc_id < 300 OR doc_id IS NULL")
    model, repartitioned_model = (
        fit_quality_model(df, max_rows=120)
        for df in (train_df, train_df.repartition(7))
    )
    assert np.array_equal(model.leaves, repartitioned_model.leaves)
    assert (
        score_quality(described.filter("doc_id >= 300"), model)
        .filter("int(score >= 0.3) != quality")
        .isEmpty()
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, described):
    rows = with_edge_case_rows(
        [generate_prose(1, 50), generate_low_quality_text(1, 50)]
    )
    features_df = extract_features(
        create_corpus_df(spark, rows, "statistics", "score", "quality", "_found", "a.b")
    )
    scored_df = score_quality(features_df, fit_quality_model(described))
    scores = collect_tuples(scored_df.select("text", "score"))
    assert len(scores) == len(rows) and len(set(scores)) == len(
        {text for _, text in rows}
    )
    assert all(0 <= score <= 1 for _, score in scores) and columns_preserved(
        scored_df, "quality", "_found", "a.b"
    )


def test_handles_empty_training_and_scoring_input(described):
    model = fit_quality_model(described.limit(0))
    assert_rows(score_quality(described, model).select("score").distinct(), [(0.5,)])
    assert_rows(score_quality(extract_features(described.limit(0)), model), [])
