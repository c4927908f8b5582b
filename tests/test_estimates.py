"""Test approximate, machine learning and iterative jobs against exact results or held-out data."""

import random
from collections import Counter
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import col

from chokepoint.plans.customs.forecast import forecast_imports, import_quantity_forecast
from chokepoint.plans.events import sql as events_sql
from chokepoint.plans.events.actors import find_frequent_actors, frequent_event_actors
from chokepoint.plans.news.classifier import (
    BAD_NEWS_MODEL,
    bad_news_classifier,
    classify_stories,
    train_model,
)
from chokepoint.plans.trade import sql as trade_sql
from chokepoint.plans.trade.markets import (
    approx_trade_lanes,
    approx_unit_value_quantiles,
    estimate_lanes,
    estimate_unit_values,
    exporter_profile_clusters,
)
from tests.support import (
    assert_rows,
    code_maps,
    create_df,
    append_raw_file,
    make_code_map_rows,
    create_raw_df,
    create_raw_table,
    run_sql,
    collect_tuples,
)


@pytest.fixture(scope="module")
def odd_trade_dir(tmp_path_factory, spark):
    """Write synthetic exports with nulls, zeros, aggregates, self-trade, duplicates and a code needing zero-padding."""
    rng = random.Random(8)
    data_dir = tmp_path_factory.mktemp("trade")
    choices = {
        "reportercode": [None, *range(14)],
        "partnercode": [None, *range(20)],
        "cmdcode": [None, 71310, 100199, 270900, 999999],
        "refyear": [None, 2023, 2024, 2024],
        "isaggregate": [None, False, False, True],
        "netwgt": [None, 0, -1, *range(1, 40)],
        "primaryvalue": [None, 0, *range(1, 40)],
    }
    rows = [
        {column: rng.choice(values) for column, values in choices.items()}
        for _ in range(400)
    ]
    append_raw_file(
        data_dir, "trade_exports", create_raw_table("trade_exports", rows + rows[:100])
    )
    code_map_rows = make_code_map_rows(
        hs6={"071310": "Peas", "100199": "Wheat", "270900": "Oil"}
    )
    append_raw_file(data_dir, "code_maps", create_raw_table("code_maps", code_map_rows))
    return str(data_dir)


@pytest.fixture(params=["odd_trade_dir", "rough_dir"])
def trade_dir(request):
    return request.getfixturevalue(request.param)


def test_lane_estimates_are_within_tolerance(spark, trade_dir):
    exact_sql = f"""
        SELECT coalesce(commodity, 'Other') AS name, refyear, count(*),
               count(DISTINCT (reportercode, partnercode, cmdcode))
        FROM ({trade_sql.BILATERAL_FLOWS}) WHERE refyear + reportercode + partnercode + cmdcode IS NOT NULL
        GROUP BY GROUPING SETS ((name, refyear), (name))"""
    expected = {
        row[:3]: row[3] for row in collect_tuples(run_sql(trade_dir, exact_sql))
    }
    estimates = collect_tuples(approx_trade_lanes(spark, trade_dir))
    assert_rows([row[:3] for row in estimates], expected)
    assert all(
        abs(row[3] - expected[row[:3]]) <= 0.03 * expected[row[:3]] for row in estimates
    )


def test_quantile_estimates_are_observed_values_within_rank_tolerance(spark, trade_dir):
    exact_sql = f"""
        SELECT coalesce(commodity, 'Other'), refyear, count(*), list_sort(list(primaryvalue / netwgt))
        FROM ({trade_sql.BILATERAL_FLOWS}) WHERE refyear IS NOT NULL AND netwgt > 0 AND primaryvalue > 0
        GROUP BY 1, 2"""
    expected = {
        row[:3]: row[3] for row in collect_tuples(run_sql(trade_dir, exact_sql))
    }
    estimates = collect_tuples(approx_unit_value_quantiles(spark, trade_dir))
    assert_rows([row[:3] for row in estimates], expected)
    for row in estimates:
        values = expected[row[:3]]
        for quantile, estimate in zip([0.05, 0.5, 0.95], row[3:]):
            ranks = [rank for rank, value in enumerate(values, 1) if value == estimate]
            assert (
                min(abs(rank - quantile * len(values)) for rank in ranks)
                <= 0.002 * len(values) + 1
            )


def test_estimates_are_within_tolerance_when_group_exceeds_sketch_capacity(spark):
    num_rows = 200_000
    exports_df = spark.range(1, num_rows + 1, numPartitions=7).selectExpr(
        "2024L AS refyear",
        "false AS isaggregate",
        "1L AS cmdcode",
        "id DIV 1000 AS reportercode",
        "id % 1000 AS partnercode",
        "1D AS netwgt",
        "double(id) AS primaryvalue",
    )
    _, _, record_count, *quantiles = estimate_unit_values(
        exports_df, code_maps(spark)
    ).first()
    assert record_count == num_rows and quantiles == pytest.approx(
        [0.05 * num_rows, 0.5 * num_rows, 0.95 * num_rows], abs=0.005 * num_rows
    )
    assert estimate_lanes(exports_df, code_maps(spark)).first().lanes == pytest.approx(
        num_rows, rel=0.03
    )


def test_clusters_converge_and_match_or_beat_top_commodity_baseline(spark, trade_dir):
    flows = run_sql(
        trade_dir,
        f"SELECT reportercode, commodity, netwgt FROM ({trade_sql.SHIPMENTS})",
    ).to_pandas()
    weights = flows.pivot_table(
        "netwgt", "reportercode", "commodity", "sum", fill_value=0
    )
    profiles = weights.div(weights.sum(axis=1), axis=0)
    assignments = (
        exporter_profile_clusters(spark, trade_dir)
        .toArrow()
        .to_pandas()
        .set_index("reportercode")
        .sort_index()
    )
    assert list(assignments.index) == list(profiles.index) and sorted(
        set(assignments.cluster)
    ) == list(range(6))
    assert np.allclose(assignments.total_netwgt, weights.sum(axis=1))

    distances = np.linalg.norm(
        profiles.values[:, None] - profiles.groupby(assignments.cluster).mean().values,
        axis=2,
    )
    assert np.allclose(
        distances[np.arange(len(assignments)), assignments.cluster],
        assignments.distance,
    )
    assert (assignments.distance <= distances.min(axis=1) + 0.001).all()

    top_commodity = profiles.idxmax(axis=1)
    most_common = sorted(
        set(top_commodity), key=lambda name: (-(top_commodity == name).sum(), name)
    )[:5]
    baseline_centroids = profiles.groupby(
        top_commodity.where(top_commodity.isin(most_common), "rest")
    ).transform("mean")
    assert (assignments.distance**2).sum() <= (
        (profiles - baseline_centroids) ** 2
    ).values.sum() + 1e-9


def assert_frequency_estimates(actual_rows, mentions):
    counts, total = Counter(mentions), len(mentions)
    estimates = {actor: estimate for actor, estimate, _ in actual_rows}
    assert {row[2] for row in actual_rows} == {total}
    assert {
        actor for actor, count in counts.items() if count >= 0.003 * total
    } <= estimates.keys()
    assert all(counts[actor] >= 0.002 * total for actor in estimates)
    assert all(
        abs(estimate - counts[actor]) <= 0.0005 * total
        for actor, estimate in estimates.items()
    )


def test_finds_frequent_actors_in_sample_data(spark, rough_dir):
    mentions = [
        actor for (actor,) in collect_tuples(run_sql(rough_dir, events_sql.MENTIONS))
    ]
    assert_frequency_estimates(
        collect_tuples(frequent_event_actors(spark, rough_dir)), mentions
    )


def test_finds_frequent_actors_when_cardinality_exceeds_sketch_capacity(spark):
    object_actors = [None, "", "hub", "hub", *(f"often {n}" for n in range(40))]
    rows = [
        (f"rare {n}", object_actors[n % (1 + n % len(object_actors))])
        for n in range(60_000)
    ]
    result_df = find_frequent_actors(
        create_df(spark, "subject string, object string", rows).repartition(3)
    )
    assert_frequency_estimates(
        collect_tuples(result_df), [actor for row in rows for actor in row if actor]
    )


def test_classifier_meets_auc_threshold_on_held_out_stories(spark, sample_dir):
    predictions = bad_news_classifier(spark, sample_dir).toArrow().to_pandas()
    assert (
        predictions.bad_probability.between(0, 1).all()
        and (predictions.predicted_bad == (predictions.bad_probability >= 0.5)).all()
    )
    labelled = predictions.dropna(subset="tag")
    is_neutral = labelled.tag == "NEUTRAL"
    pairwise_signs = np.sign(
        labelled.bad_probability[~is_neutral].values[:, None]
        - labelled.bad_probability[is_neutral].values
    )
    assert (pairwise_signs.mean() + 1) / 2 >= 0.8


def test_classifier_trains_only_on_earlier_tags_and_saves_reusable_model(
    spark, tmp_path
):
    # These headlines are synthetic; the later ones are mislabelled to expose leakage into training.
    after_cutoff = {"loaded_at": datetime(2025, 6, 1)}
    rows = [
        {"title": "Strike shuts port", "tag": "LABOUR"},
        {"description": "calm trading day", "tag": "NEUTRAL"},
    ]
    rows += [{"title": "STRIKE!", "tag": "NEUTRAL", **after_cutoff}] * 5 + [
        {"title": "calm", "tag": "WEATHER", **after_cutoff}
    ] * 5
    rows += [{"description": "unheard " * 5000 + "calm"}, {}]
    append_raw_file(
        tmp_path, "news_stories", create_raw_table("news_stories", rows, feed="recent")
    )
    predictions_df = bad_news_classifier(spark, str(tmp_path), str(tmp_path / "out"))
    expected = (
        [("STRIKE!", 2 / 3)] * 5 + [("calm", 1 / 3)] * 5 + [(None, 1 / 3), (None, 0.5)]
    )
    assert_rows(predictions_df.select("title", "bad_probability"), expected)
    model = BAD_NEWS_MODEL.table(spark, str(tmp_path / "out")).read()
    assert (
        classify_stories(
            create_raw_df(spark, "news_stories", [{"title": "port strike"}]), model
        )
        .first()
        .predicted_bad
    )


def test_classifier_predicts_even_odds_without_training_rows(spark):
    stories_df = create_raw_df(spark, "news_stories", [{"title": "anything"}])
    assert (
        classify_stories(stories_df, train_model(stories_df.limit(0)))
        .first()
        .bad_probability
        == 0.5
    )


@pytest.mark.parametrize("tables", ["tiny_dir", "rough_dir"])
def test_import_forecast_error_is_comparable_to_flat_baseline_on_noise(
    spark, request, tables
):
    forecast = (
        import_quantity_forecast(spark, request.getfixturevalue(tables))
        .toArrow()
        .to_pandas()
    )
    errors = (
        forecast[["predicted_quantity", "baseline_quantity"]]
        .sub(forecast.actual_quantity, axis=0)
        .abs()
        .sum()
    )
    assert (forecast.predicted_quantity >= 0).all()
    assert errors.predicted_quantity <= 1.1 * errors.baseline_quantity


def test_import_forecast_learns_seasonality_from_historical_data_only(spark):
    months = [
        (str(year), month) for year in (2022, 2023, 2024) for month in range(1, 13)
    ]
    rows = [
        {"year": year, "month": str(month), "category": "a", "quantity": str(month)}
        for year, month in months
    ]
    rows += [
        {"year": "2025", "month": "2", "category": "a", "quantity": "1000"},
        {"year": "2025", "month": "2", "category": "new", "quantity": "1"},
        {"year": "2024", "month": "2", "category": "returns", "quantity": "-12"},
        {"year": "2024", "month": "2", "category": "blank", "quantity": "n/a"},
    ]
    code_maps_df = code_maps(
        spark, category={name: name for name in ("a", "new", "returns", "blank")}
    )
    forecast_df = forecast_imports(
        create_raw_df(spark, "customs_lines", rows),
        code_maps_df,
        date(2025, 1, 1),
        months=2,
    )
    assert_rows(
        forecast_df.where(col("month") == 2).drop("year", "month"),
        [("a", 1000, 6.5, 2), ("returns", 0, -1, 0), ("blank", 0, 0, 0)],
    )
