"""Tests for each score against hand-computed values, and for all band boundaries."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col

from chokepoint.operators.scoring import GREEN, RED, RED_NODE, YELLOW, assign_band
from chokepoint.plans.customs.score import IMPORT_BANDS, score_imports
from chokepoint.plans.freight.score import (
    SHIPPING_BANDS,
    backtest_shipping_score,
    score_shipping,
)
from chokepoint.plans.news.score import NEWS_BANDS, score_counts, score_stories
from chokepoint.plans.prices.score import PRICE_BANDS, score_prices
from chokepoint.plans.supply.changes import (
    conform_agri_reports,
    conform_oil_reports,
    aggregate_oil_supply,
    compute_report_changes,
)
from chokepoint.plans.supply.score import (
    SUPPLY_BANDS,
    compute_supply_balance,
    score_supply,
)
from chokepoint.plans.trade.score import EXPORT_BANDS, score_exports
from tests.support import assert_rows, code_maps, create_df, create_raw_df

TODAY = date(2024, 3, 31)
OIL_REPORT_FIELDS = {
    "feed": "oil",
    "energy_product": "CRUDEOIL",
    "unit_measure": "KBD",
    "unit_description": "Thousand Barrels per day (kb/d)",
}


def days_ago(days):
    return f"{TODAY - timedelta(days):%d/%m/%Y}"


@pytest.mark.parametrize(
    ("bands", "edges"),
    [
        (
            PRICE_BANDS,
            {
                -0.1: GREEN,
                0: YELLOW,
                4.9: YELLOW,
                5: RED,
                9.9: RED,
                10: RED_NODE,
                None: None,
            },
        ),
        (
            NEWS_BANDS,
            {
                29.9: GREEN,
                30: YELLOW,
                59.9: YELLOW,
                60: RED,
                80: RED,
                80.1: RED_NODE,
                None: GREEN,
            },
        ),
        (
            SHIPPING_BANDS,
            {0.1: GREEN, 0: YELLOW, -8: YELLOW, -8.1: RED, -20: RED, -20.1: RED_NODE},
        ),
        (
            IMPORT_BANDS,
            {
                0.1: GREEN,
                0: YELLOW,
                -19.9: YELLOW,
                -20: RED,
                -79.9: RED,
                -80: RED_NODE,
                None: None,
            },
        ),
        (
            EXPORT_BANDS,
            {
                0: GREEN,
                -0.1: YELLOW,
                -9.9: YELLOW,
                -10: RED,
                -39.9: RED,
                -40: RED_NODE,
                None: None,
            },
        ),
        (
            SUPPLY_BANDS,
            {
                0.1: GREEN,
                0: YELLOW,
                -4.9: YELLOW,
                -5: RED,
                -80: RED,
                -80.1: RED_NODE,
                None: None,
            },
        ),
    ],
)
def test_band_boundaries(spark, bands, edges):
    assert_rows(
        assign_band(
            create_df(spark, "x double", [(x,) for x in edges]), col("x"), bands
        ),
        edges.items(),
    )


def test_price_score_compares_with_previous_observed_week(spark):
    daily_bars = [
        ("26/01/2024", 99, 101, 98, 100),
        ("31/01/2024", 101, 112, 100, 104),
        ("02/02/2024", 103, 107, 102, 106),
        ("2024-02-16", 54, 55, 52, 53),
        ("someday", 1, 2, 1, 2),
    ]
    rows = [
        dict(zip(["date", "open", "high", "low", "close"], bar)) for bar in daily_bars
    ]
    bars_df = create_raw_df(
        spark, "price_bars", rows, feed="commodity", symbol="W", commodity="WHEAT"
    )
    scores_df = score_prices(
        bars_df, code_maps(spark, price_name={"Wheat": "wheat", "Rice": "rice"})
    )
    assert_rows(
        scores_df.select(
            "mapped_commodity_name",
            "latest_week_rank",
            "date",
            "open",
            "close",
            "score",
            "status_color",
        ),
        [
            ("Wheat", 1, "2024-02-16", 54, 53, -50, GREEN),
            ("Wheat", 2, "31/01/2024", 103, 106, 6, RED),
            ("Wheat", 3, "26/01/2024", 99, 100, 0, YELLOW),
            ("Wheat", 4, "someday", None, None, 0, YELLOW),
            ("Rice", *[None] * 6),
            ("Diesel", *[None] * 6),
        ],
    )


def create_stories_df(spark, counts):
    """Create one row per story from (commodity, age in days, total count, bad news count) tuples."""
    rows = [
        (name, TODAY - timedelta(age), n < bad)
        for name, age, total, bad in counts
        for n in range(total)
    ]
    return create_df(spark, "commodity string, day date, bad boolean", rows)


def test_news_score_weights_share_trend_and_volume(spark):
    last_counts = [("A", 30, 10, 5), ("B", 0, 6, 3), ("C", -5, 2, 2), ("D", 1, 1, 0)]
    prior_counts = [
        ("A", 31, 4, 1),
        ("B", 60, 2, 1),
        ("D", 40, 1, 1),
        ("E", 40, 3, 3),
        ("Too old", 61, 99, 99),
    ]
    scores_df = score_stories(
        create_stories_df(spark, last_counts + prior_counts), TODAY
    )
    assert_rows(
        scores_df.select(
            "commodity", "bad_news_percent_change", "news_frequency_factor", "score"
        ),
        [
            ("A", 100, 1, 70),
            ("B", 0, 0.83, 28),
            ("C", 100, 0.51, 45.1),
            ("D", -100, 0.36, 2.2),
            ("E", -100, 0.1, 1.2),
        ],
    )


def test_null_commodity_is_not_joined_across_windows_and_bounded_excludes_future_dates(
    spark,
):
    scores_df = score_stories(
        create_stories_df(spark, [(None, 1, 2, 0), (None, 40, 3, 0), ("A", -1, 1, 1)]),
        TODAY,
        bounded=True,
    )
    assert_rows(
        scores_df.select("commodity", "last_30_days_total", "prior_30_days_total"),
        [(None, 2, 0), (None, 0, 3)],
    )


@pytest.mark.parametrize(
    ("smooth", "damping"),
    [
        (
            False,
            {
                (0, 0): 1,
                (0, 1): 1,
                (0, 2): 0.6 + 0.4 * 3**0.5,
                (3, 3): None,
                (1, 3): 0.3,
                (4, 4): None,
            },
        ),
        (
            False,
            {
                (0, 5): None,
                (0, 6): None,
                (0, 7): 0.6,
                (2, 7): 0.5,
                (6, 7): 0.6,
                (7, 7): 1,
            },
        ),
        (True, {(0, 5): 0.6, (3, 3): 0.6, (4, 4): 1, (4, 7): 0.8, (7, 7): 1}),
    ],
)
def test_damping_depends_on_story_count_and_max_count(spark, smooth, damping):
    schema = "last_total bigint, busiest bigint, last_bad bigint, prior_total bigint, prior_bad bigint"
    counts_df = create_df(spark, schema, [(*totals, 0, 1, 0) for totals in damping])
    scores_df = score_counts(counts_df, smooth).select(
        "last_total", "busiest", "damping"
    )
    assert_rows(scores_df, [(*totals, factor) for totals, factor in damping.items()])


def test_shipping_score_normalizes_over_full_history(spark):
    rows = [
        {"date": "unknown", "open": "1000"},
        {"date": days_ago(15), "open": "2000"},
        {"date": days_ago(8), "open": "", "close": "1500"},
        {"date": days_ago(7), "open": "1,600"},
    ]
    quotes_df = create_raw_df(
        spark, "freight_quotes", rows, feed="index", commodity="baltic"
    )
    weights_df = code_maps(
        spark, weight_dry={"Wheat": 0.8, "Canola": 0.2}, weight_dirty={"Brent": 1.0}
    )
    assert_rows(
        score_shipping(quotes_df, weights_df, TODAY),
        [
            ("Wheat", 0.84, 1, -16, -16, RED),
            ("Canola", 0.96, 1, -4, -4, YELLOW),
            ("Brent", 1, 1, 0, 0, YELLOW),
        ],
    )


def test_constant_freight_rate_has_zero_momentum_despite_float_error(spark):
    constant_rows = [{"date": days_ago(age), "price": "0.7"} for age in range(15)]
    rows = [
        *constant_rows,
        {"date": days_ago(99), "price": "0.1"},
        {"date": days_ago(-1), "price": "9"},
    ]
    quotes_df = create_raw_df(spark, "freight_quotes", rows, feed="dirty")
    weights_df = code_maps(spark, weight_dirty={"Long": 1.0, "Short": -1.0})
    for scores_df in (
        score_shipping(quotes_df, weights_df, TODAY, True),
        backtest_shipping_score(quotes_df, weights_df, TODAY, TODAY),
    ):
        assert_rows(scores_df.select("status_color"), [(YELLOW,), (YELLOW,)])


def test_import_score_zero_fills_all_observed_months(spark):
    rows = [
        {
            "month": "1",
            "category": "wheat",
            "customsitem_8_digits": "1",
            "quantity": "200000",
        },
        {"month": "02", "category": "wheat", "quantity": "1E5"},
        {"month": "4", "customsitem_8_digits": "01", "quantity": "7"},
        {"month": "13", "category": "wheat", "quantity": "7"},
        {"month": "1", "customsitem_8_digits": "1", "quantity": "99999.5"},
    ]
    maps_df = code_maps(spark, category={"wheat": "Wheat"}, hs8={"1": "Rice"})
    assert_rows(
        score_imports(
            create_raw_df(spark, "customs_lines", rows, year="2024"), maps_df
        ).drop("year"),
        [
            (2, 2, "Wheat", 100_000, 200_000, -50, RED),
            (4, 1, "Wheat", 0, 150_000, -100, RED_NODE),
            (2, 2, "Rice", 0, 100_000, 0, YELLOW),
            (4, 1, "Rice", 0, 50_000, 0, None),
        ],
    )


@pytest.mark.parametrize("pad_codes", [False, True])
def test_export_score_adjusts_for_coverage_across_year_boundary(spark, pad_codes):
    quarters = [
        (2023, 9, 100, 10),
        (2023, 10, 120, 11),
        (2024, 1, 60, 11),
        (2024, 4, 5, 1),
    ]
    rows = [
        {"refyear": year, "refmonth": month, "netwgt": weight}
        for year, month, weight, _ in quarters
    ]
    exports_df = create_raw_df(
        spark,
        "trade_exports",
        [*rows, rows[0] | {"cmdcode": 71310}],
        reportercode=1,
        cmdcode=270900,
    )
    release_rows = [
        {"period": f"{year}{month:02}", "totalrecords": record_count}
        for year, month, _, record_count in quarters
    ]
    releases_df = create_raw_df(spark, "trade_releases", release_rows, reportercode=1)
    maps_df = code_maps(spark, hs6={"270900": "Crude Oil", "071310": "Peas"})
    scores_df = score_exports(exports_df, releases_df, maps_df, pad_codes)
    crude_scores = [
        (20233, 10 / 3, GREEN),
        (20234, 40 / 3, GREEN),
        (20241, -140 / 3, RED_NODE),
    ]
    null_scores = [(20233, None, None), (20234, None, None), (20241, None, None)]
    peas_scores = [(20233, 0, GREEN), *null_scores[1:]] if pad_codes else null_scores
    expected = {
        "Crude Oil": crude_scores,
        "Brent": crude_scores,
        "Jet Fuel": null_scores,
        "Peas": peas_scores,
    }
    assert_rows(
        scores_df.select(
            "mapped_commodity_name",
            "quarter_num",
            "availability_adjusted_score",
            "status_color",
        ),
        [(name, *row) for name, score_rows in expected.items() for row in score_rows],
    )


@pytest.mark.parametrize(
    ("own_baseline", "cake", "seed"), [(False, -90, 150), (True, 0, -10)]
)
def test_supply_score_is_computed_only_for_latest_date(spark, own_baseline, cake, seed):
    observations = [
        ("Cake", 1, 10),
        ("Seed", 1, 190),
        ("Cake", 2, 10),
        ("Seed", 2, 171 if own_baseline else 175),
    ]
    rows = [
        {
            "commodity_description": f"Soy {sub_commodity}",
            "date": f"{month}/1/2024",
            "value": value,
        }
        for sub_commodity, month, value in observations
    ]
    reports_df = create_raw_df(
        spark, "supply_reports", rows, feed="agri", attribute_description="Total Supply"
    )
    maps_df = code_maps(
        spark,
        supply_contains={"Soy": "Soy"},
        supply_universe={"Soy": "Soy", "Rice": "Rice"},
    )
    scores_df = score_supply(
        compute_supply_balance(reports_df, maps_df), maps_df, own_baseline
    )
    assert_rows(
        scores_df.select(
            "mapped_commodity_name", "month_num", "sub_commodity", "score"
        ),
        [
            ("Soy", 1, "Soy Cake", cake),
            ("Soy", 1, "Soy Seed", seed),
            ("Soy", 2, "Soy Cake", None),
            ("Soy", 2, "Soy Seed", None),
            ("Rice", None, None, None),
        ],
    )


def test_score_and_detail_use_different_oil_supply_formulas(spark):
    flows = {
        "INDPROD": "10",
        "REFGROUT": "7",
        "TOTIMPSB": "2",
        "STOCKCH": "-1",
        "TOTDEMO": "4",
        "OSOURCES": "x",
    }
    rows = [
        {"flow_breakdown": flow, "obs_value": value} for flow, value in flows.items()
    ]
    reports_df = create_raw_df(
        spark, "supply_reports", rows, date="01/03/2024", **OIL_REPORT_FIELDS
    )
    maps_df = code_maps(spark, oil_product={"CRUDEOIL": "Crude Oil"})
    assert_rows(
        compute_supply_balance(reports_df, maps_df),
        [("Crude Oil", date(2024, 3, 1), 4, 10, 11)],
    )
    assert_rows(
        aggregate_oil_supply(conform_oil_reports(reports_df, maps_df)).select(
            "current_value"
        ),
        [(18,)],
    )


def test_pct_change_cap_is_higher_for_agri_than_oil(spark):
    rows = [
        {"date": f"2024-0{month}-01", "value": n, "obs_value": str(n)}
        for month, n in [(1, 1), (2, 20)]
    ]
    raw_df = create_raw_df(
        spark,
        "supply_reports",
        [
            row | feed_fields
            for row in rows
            for feed_fields in (OIL_REPORT_FIELDS, {"feed": "agri"})
        ],
    )
    maps_df = code_maps(spark, oil_product={"CRUDEOIL": "Crude Oil"})
    changes_df = compute_report_changes(
        conform_agri_reports(raw_df, maps_df).union(
            conform_oil_reports(raw_df, maps_df)
        ),
        task_rows=1,
    )
    increases_df = changes_df.filter("change = 19").select("commodity", "pct_change")
    assert_rows(increases_df, [("Unknown", 1900), ("Crude Oil", None)])
