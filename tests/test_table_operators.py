"""Unit tests for the cleaning, lookup, reshape, join, time series and scoring operators."""

from datetime import date
from functools import partial
from decimal import Decimal
from operator import lt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from chokepoint.functions.dates import DAY_FIRST, YEAR_FIRST
from chokepoint.operators import cleaning, joins, lookups, reshape, scoring, series
from chokepoint.session import stage
from tests.support import assert_rows, code_maps, create_df, collect_tuples


def test_conform_to_schema_renames_casts_and_selects_columns(spark):
    raw_df = create_df(
        spark,
        "`Day ` string, n string, cost string, flag boolean, spare int",
        [
            ("5/3/2024", "043", "1.23456", True, 1),
            ("soon", "4.0", "n/a", None, 2),
        ],
    )
    schema = "day date, n bigint, cost decimal(18,4), flag bigint"
    typed_df = cleaning.conform_to_schema(
        raw_df, schema, {"day": "Day "}, dates=[DAY_FIRST]
    )
    assert typed_df.columns == ["day", "n", "cost", "flag"]
    assert_rows(
        typed_df,
        [(date(2024, 3, 5), 43, Decimal("1.2346"), 1), (None, None, None, None)],
    )


@pytest.mark.parametrize(
    "read_strictly",
    [
        lambda df: cleaning.conform_to_schema(df, "x bigint", strict=True),
        lambda df: cleaning.parse_dates(df, "x", [DAY_FIRST], strict=True),
        lambda df: cleaning.parse_numbers(df, ["x"], strict=True),
    ],
)
def test_strict_parsing_rejects_invalid_text_but_allows_null(spark, read_strictly):
    assert_rows(read_strictly(create_df(spark, "x string", [(None,)])), [(None,)])
    with pytest.raises(PySparkException, match="unreadable x: n/a"):
        read_strictly(create_df(spark, "x string", [("n/a",)])).collect()


def test_parse_dates_drops_rows_missing_required_date(spark):
    df = create_df(spark, "x string", [("2024-3-5",), ("6/3/2024",), ("",), (None,)])
    parsed_df = cleaning.parse_dates(df, "x", [DAY_FIRST, YEAR_FIRST], required=True)
    assert_rows(parsed_df, [(date(2024, 3, 5),), (date(2024, 3, 6),)])


def test_union_feeds_matches_columns_by_name(spark):
    union_df = cleaning.union_feeds(
        create_df(spark, "a int, b int", [(1, 2)]),
        create_df(spark, "c int, a int", [(3, 4)]),
    )
    assert_rows(union_df, [(1, 2, None), (4, None, 3)])


def test_map_codes_prefers_override_then_label_then_default(spark):
    df = create_df(
        spark,
        "code string, fixed string",
        [("a", None), ("a", "Fixed"), ("A", None), (None, None)],
    )
    lookup_df = lookups.get_code_map(
        code_maps(spark, goods={"a": "Apples"}, other={"A": "Ants"}), "goods"
    )
    mapped_df = lookups.map_codes(
        df, col("code"), lookup_df, "name", override=col("fixed"), default=col("code")
    )
    assert_rows(mapped_df.select("name"), [("Apples",), ("Fixed",), ("A",), (None,)])


def test_get_code_map_keeps_first_entry_for_duplicate_code(spark):
    entries = [(2, "goods", "a", "Later"), (1, "goods", "a", "First")]
    maps_df = create_df(
        spark, "entry_id bigint, map_name string, code string, label string", entries
    )
    assert_rows(lookups.get_code_map(maps_df, "goods"), [("a", "First")])


def test_classify_prefers_exact_match_then_first_substring_rule(spark):
    maps_df = code_maps(
        spark,
        equals={"Oil Cake": "Feed"},
        contains={"Seed": "Seeds", "Oil": "Oils", "é": "Accent"},
    )
    expected = {
        "Oil Cake": "Feed",
        "Oil Seed": "Seeds",
        "Oil": "Oils",
        "oil": "oil",
        "blé": "Accent",
        "": "",
    }
    df = create_df(spark, "text string", [(text,) for text in [*expected, "Oil", None]])
    rules = lookups.get_code_map(maps_df, "equals"), lookups.get_map_entries(
        maps_df, "contains"
    )
    assert_rows(
        lookups.classify(df, "text", *rules, "kind"),
        [*expected.items(), ("Oil", "Oils"), (None, None)],
    )


def test_unpivot_keeps_all_null_groups(spark):
    wide_df = create_df(
        spark,
        "id int, v1 int, d1 string, v2 int, d2 string",
        [(1, 10, "x", None, None)],
    )
    groups = {"one": {"v": "v1", "d": "d1"}, "two": {"v": "v2", "d": "d2"}}
    assert_rows(
        reshape.unpivot_groups(wide_df, ["id"], groups, "part"),
        [(1, "one", 10, "x"), (1, "two", None, None)],
    )


def test_explode_variants_expands_only_listed_labels(spark):
    df = create_df(spark, "name string, n int", [("oil", 1), ("rice", 2), (None, 3)])
    assert_rows(
        reshape.fan_out(df, "name", {"oil": ["A", "B"]}),
        [("A", 1), ("B", 1), ("rice", 2), (None, 3)],
    )


def test_complete_grid_includes_every_entity_period_pair(spark):
    facts_df = create_df(
        spark,
        "name string, month int, n int",
        [("a", 1, 5), ("stray", 3, 7), ("a", None, 9)],
    )
    entities_df = create_df(spark, "name string", [("a",), ("b",)])
    grid_df = reshape.complete_grid(
        facts_df, entities_df, facts_df.select("month"), fill={"n": 0}
    )
    assert_rows(grid_df, [("a", 1, 5), ("a", 3, 0), ("b", 1, 0), ("b", 3, 0)])
    assert_rows(
        reshape.complete_grid(facts_df, entities_df),
        [("a", 1, 5), ("a", None, 9), ("b", None, None)],
    )


@pytest.mark.parametrize(
    "join",
    [joins.link_dimension, joins.pair_feeds, partial(joins.pair_feeds, task_rows=1)],
)
@pytest.mark.parametrize("known_size", [True, False])
def test_outer_joins_match_native_full_join(spark, join, known_size):
    left_df = create_df(
        spark,
        "a string, x int",
        [("hot", n) for n in range(5)] + [("left", 1), (None, 2), (None, 2)],
    )
    right_df = create_df(
        spark,
        "b string, y int",
        [("hot", 1), ("hot", 1), ("right", 2), ("right", 2), (None, 3)],
    )
    expected = collect_tuples(left_df.join(right_df, left_df.a == right_df.b, "full"))
    input_dfs = map(stage, (left_df, right_df)) if known_size else (left_df, right_df)
    assert_rows(join(*input_dfs, "a", "b"), expected)


def test_is_small_requires_known_size_within_limit(spark):
    df = create_df(spark, "x int", [(1,)])
    staged_df = stage(df)
    assert joins.is_small(staged_df.filter("x > 0"))
    assert not joins.is_small(staged_df, limit=10)
    assert not joins.is_small(df)


def test_attach_matches_null_keys(spark):
    df = create_df(
        spark, "a string, b int, n int", [("x", None, 1), ("x", None, 2), (None, 1, 4)]
    )
    totals_df = df.groupBy("a", "b").agg(F.sum("n").alias("total"))
    assert_rows(
        joins.attach(df, totals_df, ["a", "b"]),
        [("x", None, 1, 3), ("x", None, 2, 3), (None, 1, 4, 4)],
    )


@pytest.mark.parametrize(("open_from", "opening"), [("last", 4.0), ("first", 1.0)])
def test_resample_ohlc_uses_close_from_last_day(spark, open_from, opening):
    bars_df = create_df(
        spark,
        "day date, open double, high double, low double, close double",
        [
            (date(2024, 1, 29), 1.0, 9.0, 1.0, 8.0),
            (date(2024, 2, 4), 5.0, 6.0, 0.5, None),
            (date(2024, 2, 4), 4.0, 6.0, 2.0, 3.0),
            (None, 7.0, 7.0, 7.0, 7.0),
        ],
    )
    weekly_bar = (date(2024, 1, 29), date(2024, 2, 4), opening, 9.0, 0.5, 3.0)
    assert_rows(
        series.resample_ohlc(bars_df, [], "day", "week", open_from),
        [weekly_bar, (None, None, None, 7.0, 7.0, None)],
    )


@pytest.mark.parametrize(
    ("options", "changes"),
    [
        ({}, [None, -150.0, -100.0, None, 1900.0]),
        ({"default": 0.0, "positive_base": True}, [0.0, -150.0, 0.0, 0.0, 1900.0]),
        ({"cap": 1000}, [None, -150.0, -100.0, None, None]),
        ({"adjacent": lambda period: period - 1}, [None, -150.0, None, None, 1900.0]),
    ],
)
def test_period_change(spark, options, changes):
    values = {1: 10.0, 2: -5.0, 4: 0.0, 5: 1.0, 6: 20.0}
    df = create_df(
        spark, "k int, t int, v double", [(0, *point) for point in values.items()]
    )
    assert_rows(
        series.with_period_change(df, ["k"], "t", "v", **options).select(
            "t", "pct_change"
        ),
        zip(values, changes),
    )


def test_trailing_baseline_is_mean_of_preceding_rows(spark):
    df = create_df(
        spark,
        "k int, t int, v double",
        [(0, 1, 4.0), (0, 2, 16.0), (0, 3, 5.0), (0, 4, 21.0)],
    )
    baseline_df = series.with_trailing_baseline(
        df, ["k"], ["t"], "v", periods=2, floor=10
    ).drop("k", "v")
    assert_rows(
        baseline_df,
        [(1, None, None), (2, 4.0, None), (3, 10.0, -50.0), (4, 10.5, 100.0)],
    )


@pytest.mark.parametrize(("bounded", "last"), [(False, 3), (True, 2)])
def test_compare_windows_has_no_gap_or_overlap(spark, bounded, last):
    df = create_df(
        spark,
        "k int, day date",
        [(0, date(2024, 1, day)) for day in (5, 6, 12, 13, 20, 21)] + [(1, None)],
    )
    counts_df = series.compare_windows(
        df, ["k"], "day", date(2024, 1, 20), 7, {"n": count_if}, bounded=bounded
    )
    assert_rows(counts_df, [(0, last, 2)])


def test_periods_are_ranked_per_series_and_latest_is_dropped_globally(spark):
    df = create_df(
        spark, "k string, t int", [("a", 1), ("a", 3), ("a", 3), ("a", None), ("b", 2)]
    )
    expected_ranks = [
        ("a", 3, 1),
        ("a", 3, 1),
        ("a", 1, 2),
        ("a", None, 3),
        ("b", 2, 1),
    ]
    assert_rows(series.rank_periods(df, ["k"], "t", "rank"), expected_ranks)
    assert_rows(series.drop_latest_period(df, "t"), [("a", 1), ("b", 2)])


def test_forward_fill_stops_at_next_value_or_max_age(spark):
    df = create_df(
        spark,
        "k int, day date, v int",
        [(0, date(2024, 1, 1), 10), (0, date(2024, 1, 3), 30)],
    )
    filled_df = series.forward_fill(df, ["k"], "day", 2, "on").select(F.day("on"), "v")
    assert_rows(filled_df, [(1, 10), (2, 10), (3, 30), (4, 30), (5, 30)])


def test_latest_versions_keeps_entire_latest_row_per_key(spark):
    df = create_df(
        spark,
        "k int, t int, v int",
        [(None, 1, 9), (None, 2, None), (1, 5, None), (1, 5, 0)],
    )
    assert_rows(
        series.latest_versions(df, ["k"], ["t", "v"]), [(None, 2, None), (1, 5, 0)]
    )


def test_minmax_normalize_returns_null_for_constant_group(spark):
    df = create_df(
        spark,
        "k string, v double",
        [(None, 2.0), (None, 3.0), (None, 6.0), ("flat", 1.0), ("flat", 1.0)],
    )
    scaled_df = scoring.minmax_normalize(df, ["k"], "v", "scaled").select("scaled")
    assert_rows(scaled_df, [(0.0,), (0.25,), (1.0,), (None,), (None,)])


def test_weighted_exposure_treats_missing_signal_as_zero(spark):
    signals_df = create_df(
        spark, "source string, v double", [("sea", 10.0), ("air", None)]
    )
    entries = [("a", "sea", 0.5), ("a", "air", 0.5), ("b", "rail", 1.0)]
    weights_df = create_df(spark, "name string, source string, weight double", entries)
    assert_rows(
        scoring.weighted_exposure(signals_df, weights_df, "source", ["name"], "v", "w"),
        [("a", 5.0), ("b", 0.0)],
    )


def test_coverage_adjustment_preserves_nulls(spark):
    rows = [("a", 200.0, 30.0), ("a", -5.0, 10.0), ("a", None, None), ("b", None, None)]
    adjusted_df = scoring.adjust_for_coverage(
        create_df(spark, "k string, dw double, dc double", rows), ["k"], "dw", "dc"
    )
    expected = [
        (20.0, 190.0, 100.0),
        (20.0, 5.0, 5.0),
        (20.0, None, None),
        (0.0, None, None),
    ]
    assert_rows(adjusted_df.drop("k", "dw", "dc"), expected)


def test_assign_band_treats_nan_as_null(spark):
    df = create_df(spark, "x double", [(-1.0,), (0.0,), (None,), (float("nan"),)])
    bands = scoring.Bands([("low", lt, 0)], otherwise="high", on_null="none")
    assert_rows(
        scoring.assign_band(df, col("x"), bands).drop("x"),
        [("low",), ("high",), ("none",), ("none",)],
    )
