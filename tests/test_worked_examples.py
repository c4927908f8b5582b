"""Test jobs against hand-calculated results on small inputs, covering window boundaries, ties and null keys."""

import statistics
from datetime import date, datetime, timedelta

import pytest

from chokepoint.catalog import JOBS
from chokepoint.sources.schemas import RAW_SCHEMAS
from tests.support import (
    assert_rows,
    append_raw_file,
    make_code_map_rows,
    create_raw_table,
)

LATE_LOAD_FIELDS = {"loaded_at": datetime(2025, 6, 28)}


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on raw tables, each given as a list of rows or a (rows, defaults) tuple."""

    def run_job(job_name, code_maps=None, options=None, **tables):
        for table in RAW_SCHEMAS:
            rows = (
                make_code_map_rows(**code_maps or {})
                if table == "code_maps"
                else tables.get(table, [])
            )
            rows, defaults = rows if isinstance(rows, tuple) else (rows, {})
            append_raw_file(tmp_path, table, create_raw_table(table, rows, **defaults))
        return JOBS[job_name](spark, str(tmp_path), **options or {})

    return run_job


def make_price_bars(*closes):
    """Build (rows, defaults) for the daily bars of one price series from (day, close) pairs."""
    defaults = {"feed": "commodity", "symbol": "T", "commodity": "tin"}
    return [{"date": str(day), "close": close} for day, close in closes], defaults


def make_news_stories(*stories):
    """Build (rows, defaults) for historic tin news stories from (day, tag) pairs."""
    defaults = {"feed": "historic", "commodity": "tin", "country": "Norland"}
    return [{"date": day, "tag": tag} for day, tag in stories], defaults


def test_price_reaction_uses_seven_day_windows_excluding_news_day(run):
    bars = make_price_bars(
        ("2024-3-3", 100),
        ("2024-3-10", 500),
        ("2024-3-17", 90),
        ("2024-3-17", 110),
        ("2024-3-18", 999),
    )
    news = make_news_stories(
        ("10/3/2024", "STRIKE"),
        ("10/3/2024", None),
        ("10/3/2024", "NEUTRAL"),
        ("3/3/2024", "STRIKE"),
    )
    crosswalk = [{"news_commodity": "Tin", "price_commodity": "tin"}] * 2
    reactions_df = run(
        "news_price_reaction",
        price_bars=bars,
        news_stories=news,
        commodity_crosswalk=crosswalk,
    )
    assert_rows(reactions_df, [("Tin", date(2024, 3, 10), "T", 2, 100, 110, 10)])


def test_forecast_accuracy_uses_close_at_most_one_week_old(run):
    defaults = {
        "feed": "commodity",
        "symbol": "T",
        "forecastdate1": "8/3/2024",
        "forecast2": 1,
        "forecastdate2": "9/3/2024",
    }
    sheets = [
        {"forecast1": 110, "last": 50},
        {"forecast1": 70},
        {"forecast3": 1, "forecastdate3": "1/7/2025"},
    ]
    accuracy_df = run(
        "forecast_accuracy",
        forecast_sheets=(sheets, defaults),
        price_bars=make_price_bars(("2024-3-1", 100), ("2025-6-30", 1)),
    )
    assert_rows(accuracy_df, [("commodity", "T", "forecast1", 2, -10, 20, 50)])


def test_alert_episode_starts_at_five_percent_and_spans_missing_weeks(run):
    bars = make_price_bars(
        ("2024-1-1", 100),
        ("2024-1-14", 105),
        ("2024-2-5", 210),
        ("2024-2-12", 220),
        ("2024-2-19", 330),
    )
    expected = [
        (date(2024, 1, 8), date(2024, 2, 5), 2, 100, 110, False),
        (*[date(2024, 2, 19)] * 2, 1, 50, 50, True),
    ]
    assert_rows(
        run("price_alert_episodes", price_bars=bars).drop("feed", "symbol"), expected
    )


def test_volatility_requires_twenty_prior_returns(run):
    bars = make_price_bars(
        *((date(2024, 1, 1) + timedelta(n), 100 + 100 * (n % 2)) for n in range(22))
    )
    stddev = statistics.stdev([100, -50] * 10)
    volatility_df = run("price_volatility", price_bars=bars).filter(
        "volatility IS NOT NULL"
    )
    assert_rows(
        volatility_df.drop("feed", "symbol"),
        [(date(2024, 1, 22), 200, 100, stddev, 100 / stddev)],
    )


def test_backtest_counts_story_in_latest_then_prior_window(run):
    backtest_df = run(
        "news_score_backtest", news_stories=make_news_stories(("1/1/2025", "STRIKE"))
    )
    periods_df = backtest_df.groupBy(
        "last_total", "prior_total", "score", "status_color"
    ).agg({"as_of": "min", "*": "count"})
    expected = [
        (1, 0, 30, "Yellow", date(2025, 1, 1), 31),
        (0, 1, None, "Green", date(2025, 2, 1), 30),
    ]
    assert_rows(
        periods_df.select(*periods_df.columns[:4], "min(as_of)", "count(1)"), expected
    )


def make_trade_exports(*rows):
    """Build (rows, defaults) for 2024 tin exports from (month, weight, loaded_at) tuples."""
    defaults = {"refyear": 2024, "reportercode": 1, "cmdcode": 800110}
    return [
        {"refmonth": month, "netwgt": weight, "loaded_at": loaded_at}
        for month, weight, loaded_at in rows
    ], defaults


def test_filing_loaded_at_publication_time_restates_score(run):
    before_publication = datetime(2024, 12, 31, 23, 59)
    at_publication = datetime(2025, 1, 1)
    exports = make_trade_exports(
        (1, 100, before_publication),
        (4, 50, before_publication),
        (7, 1, before_publication),
        (6, 50, at_publication),
    )
    restated_df = run(
        "export_score_restatement", {"hs6": {"800110": "Tin"}}, trade_exports=exports
    )
    assert_rows(
        restated_df.filter("mapped_commodity_name = 'Tin'").drop(
            "mapped_commodity_name"
        ),
        [
            (20241, 100, 100, 0, 0, "Green", "Green", 0, False),
            (20242, 50, 100, -50, 0, "Red Node", "Green", 1, True),
        ],
    )


def test_reporting_gaps_identify_missing_sources(run):
    exports = [{"reportercode": 1, "period": "202401"}] * 2 + [
        {"period": "202403"},
        {"reportercode": 3, "period": "2024"},
    ]
    releases = [
        {"reportercode": 1, "period": "202401"},
        {"reportercode": 2, "period": "202402"},
    ]
    january = date(2024, 1, 1)
    february = date(2024, 2, 1)
    assert_rows(
        run("reporting_gaps", trade_exports=exports, trade_releases=releases),
        [
            (1, february, 0, 0, "both", january),
            (2, january, 0, 0, "both", None),
            (2, february, 0, 1, "no_exports", None),
        ],
    )


def test_risk_board_uses_worst_latest_weekly_status_across_series(run):
    rows, defaults = make_price_bars(
        ("2025-6-2", 1), ("2025-6-9", 100), ("2025-6-16", 106)
    )
    rows += [
        {"symbol": "U", "date": "2025-6-9", "close": 9},
        {"symbol": "U", "date": "2025-6-23", "close": 8},
    ]
    board_df = run(
        "risk_board",
        {"price_name": {"Crude Oil (WTI)": "TIN"}},
        price_bars=(rows, defaults),
    )
    assert_rows(
        board_df, [("Crude Oil", "Red", None, None, None, None, None, "Red", 1)]
    )


def test_risk_board_changes_when_bar_is_loaded_after_baseline_date(run):
    rows, defaults = make_price_bars(("2025-6-9", 100), ("2025-6-16", 90))
    rows[1] |= {"loaded_at": datetime(2025, 6, 23, 23, 59)}
    rows += [{"date": "2025-6-17", "close": 120, "loaded_at": datetime(2025, 6, 24)}]
    rows += [{"date": "2025-6-18", "close": 1, "loaded_at": datetime(2025, 7, 1)}]
    changes_df = run(
        "risk_board_changes",
        {"price_name": {"Tin": "tin"}},
        price_bars=(rows, defaults),
    )
    assert_rows(changes_df, [("Tin", "price", "Green", "Red Node", "worse")])


def test_zero_padding_hs_codes_adds_missing_commodity_scores(run):
    rows, defaults = make_trade_exports(
        *(
            (month, weight, datetime(2025, 1, 1))
            for month, weight in [(1, 100), (4, 80), (7, 1)]
        )
    )
    changes_df = run(
        "score_rule_changes",
        {"hs6": {"090111": "Coffee"}},
        trade_exports=(rows, defaults | {"cmdcode": 90111}),
    )
    expected = [("20241", None, None, 0, "Green"), ("20242", None, None, -20, "Red")]
    assert_rows(changes_df, [("pad_codes", "Coffee", *row) for row in expected])


def test_export_detail_fans_out_by_release_and_keeps_unmatched_rows(run):
    join_key = {"reportercode": 1, "period": "202401"}
    detail_df = run(
        "export_detail",
        {"hs6": {"090111": "Coffee"}},
        trade_exports=[
            {**join_key, "cmdcode": 90111, "refperiodid": 20240101},
            {"period": "202401", "netwgt": 7},
        ],
        trade_releases=[
            {**join_key, "totalrecords": 5},
            {**join_key, "totalrecords": 6},
            {"period": "202401", "totalrecords": 9},
        ],
        commodity_crosswalk=[
            {"hs_code": "090111", "hs_name": "beans"},
            {"hs_name": "uncoded"},
        ],
    )
    matched = [
        (None, record_count, "beans", date(2024, 1, 1), "Coffee")
        for record_count in (5, 6)
    ]
    unmatched = [(7, None, None, None, "Other"), (None, None, "uncoded", None, "Other")]
    assert_rows(
        detail_df.select("netwgt", "totalrecords", "hs_name", "date", "commodity"),
        matched + unmatched,
    )


def test_feed_freshness_respects_window_boundaries_and_lists_empty_feeds(run):
    load_days = [(4, 30), (5, 1), (5, 30), (5, 31), (6, 25), (7, 1)]
    freshness_df = run(
        "feed_freshness",
        geo_events=(
            [{"loaded_at": datetime(2025, *day)} for day in load_days],
            {"feed": "live"},
        ),
    )
    live = ("live", 2, 2, date(2025, 6, 25), 5, (30 / 31 - 1) * 100)
    archive = ("archive", 0, 0, None, None, None)
    assert_rows(
        freshness_df.filter("table_name = 'geo_events'").drop("table_name"),
        [live, archive],
    )
    assert freshness_df.count() == 16


def test_duplicate_audit_ignores_load_time_and_distinguishes_null_from_empty(run):
    events = [
        {"title": "a"},
        {"title": "a", **LATE_LOAD_FIELDS},
        {"title": "a"},
        {"snippet": "a"},
        {"title": ""},
        {},
    ]
    assert_rows(
        run("repeated_row_audit", geo_events=(events, {"feed": "live"})),
        [("geo_events", "live", 6, 2, 3)],
    )


def test_import_unit_mix_treats_null_as_distinct_unit(run):
    lines = [
        ("tin", "kg", "30"),
        ("tin", None, "10"),
        ("tin", "t", "n/a"),
        ("tea", "kg", "1"),
    ]
    lines = [
        {
            "category": category,
            "quantity_measurementunitname": unit,
            "quantity": quantity,
        }
        for category, unit, quantity in lines
    ]
    unit_mix_df = run(
        "import_unit_mix",
        {"category": {"tin": "Tin", "tea": "Tea"}},
        customs_lines=lines,
    )
    assert_rows(unit_mix_df, [("Tin", "kg", 1, 30, 75, 2), ("Tin", None, 1, 10, 25, 2)])


def test_freight_sensitivity_is_null_for_constant_quotes_with_varying_weekly_counts(
    run,
):
    mondays = [date(2024, 1, 1) + timedelta(weeks=week) for week in range(8)]
    quotes = [
        {"date": f"{day:%d/%m/%Y}"}
        for week, day in enumerate(mondays)
        for _ in range(3 + week % 3)
    ]
    sensitivity_df = run(
        "freight_price_sensitivity",
        freight_quotes=(
            quotes,
            {"feed": "index", "commodity": "baltic", "open": "1,500.1"},
        ),
        price_bars=make_price_bars(
            *((day, 100 + week**2) for week, day in enumerate(mondays))
        ),
    )
    assert_rows(sensitivity_df, [("T", 7, None, None, None)])


def test_equal_supply_reports_score_exactly_zero(run):
    defaults = {
        "feed": "agri",
        "commodity_description": "Rye",
        "attribute_description": "Total Supply",
        "value": 1500.1,
    }
    scores_df = run(
        "supply_score",
        supply_reports=(
            [{"date": f"2024-{month}-1"} for month in range(1, 5)],
            defaults,
        ),
    )
    assert_rows(
        scores_df.filter("month_num = 1").selectExpr("score = 0", "status_color"),
        [(True, "Yellow")],
    )


def test_equal_monthly_imports_score_exactly_zero(run):
    defaults = {"year": "2024", "category": "tin", "quantity": "150000.1"}
    lines = [{"month": str(month)} for month in range(1, 13)], defaults
    scores_df = run("import_score", {"category": {"tin": "Tin"}}, customs_lines=lines)
    assert_rows(
        scores_df.selectExpr("score = 0", "status_color"), [(True, "Yellow")] * 11
    )


@pytest.mark.parametrize("name", ["event_map_cells", "stream_event_bursts"])
def test_report_count_is_null_on_int64_overflow(run, name):
    events = [
        {"date": "2024-01-01", "event_count": str(2**63 - 1)},
        {"date": "2024-01-01"},
        {"date": "2024-05-01"},
    ]
    result_df = run(
        name, geo_events=(events, {"subject": "A", "loc_lat": "1", "loc_lon": "1"})
    )
    assert_rows(result_df.select("events", "reports"), [(2, None), (1, 1)])


def test_customs_detail_supports_custom_goods_map(run):
    code_maps = {"hs8": {"1": "Tin"}, "detail": {"1": "Solder"}}
    lines = [{"customsitem_8_digits": "1"}]
    assert_rows(
        run(
            "customs_detail", code_maps, {"goods_map": "detail"}, customs_lines=lines
        ).select("commodity"),
        [("Solder",)],
    )


def test_monthly_panel_distinguishes_missing_rows_from_null_values(run):
    panel_df = run(
        "commodity_month_panel",
        {
            "price_name": {"Tin": "tin"},
            "category": {"tin": "Tin"},
            "domain": {"Tin": "Metals"},
        },
        price_bars=make_price_bars(
            ("2024-1-15", 100), ("2024-1-22", 110), ("2024-1-31", 1), ("2024-2-1", 99)
        ),
        news_stories=make_news_stories(
            ("31/1/2024", None), ("1/1/2024", "NEUTRAL"), ("someday", "STRIKE")
        ),
        customs_lines=[
            {"category": "tin", "year": "2024", "month": "3", "quantity": "n/a"}
        ],
    )
    expected = [(1, 5, 2, 1), (2, -10, 0, 0), (3, None, 0, 0)]
    assert_rows(
        panel_df,
        [
            ("Tin", date(2024, month, 1), "Metals", *metrics, None, None, None)
            for month, *metrics in expected
        ],
    )


def test_country_profile_includes_unknown_origins_in_total_and_counts_each_note_once(
    run,
):
    lines = [
        ("tin", "NA", "7", "1"),
        ("tin", None, "7", "3"),
        ("tea", "NA", "7", "2"),
        ("tea", "", "8", "6"),
    ]
    out_of_window_line = ("tin", "NA", "6", "99")
    lines = [
        dict(zip(["category", "origin_country", "month", "quantity"], line))
        for line in [*lines, out_of_window_line]
    ]
    profile_df = run(
        "origin_country_profile",
        {"category": {"tin": "Tin", "tea": "Tea"}, "country": {"NA": "Norland"}},
        customs_lines=(lines, {"year": "2024"}),
        geo_events=(
            [{"date": f"2025-{day}"} for day in ("05-30", "05-31", "06-30", "07-01")],
            {"location_country": "NA"},
        ),
        news_stories=make_news_stories(("1/6/2025", None), ("1/6/2025", "NEUTRAL")),
        market_notes=(
            [{"countries": "Norland; Norland"}, {"countries": "Norlandia"}],
            {"feed": "agri", "date": "1/6/2025"},
        ),
    )
    assert_rows(profile_df, [("NA", "Norland", 2, "Tea", 0.25, 2, 2, 1, 1)])


def test_warning_hit_rate_uses_latest_status_per_month(run):
    monthly_lines = [
        {"month": str(month), "quantity": quantity}
        for month, quantity in [(1, "1e6"), (2, "1e5"), (3, "1e5"), (4, "1e7")]
    ]
    hit_rates_df = run(
        "import_warning_hit_rate",
        {"price_name": {"Tin": "tin"}, "category": {"tin": "Tin"}},
        price_bars=make_price_bars(
            ("2024-1-1", 10), ("2024-1-8", 20), ("2024-1-15", 19), ("2024-2-5", 40)
        ),
        customs_lines=(monthly_lines, {"year": "2024", "category": "tin"}),
    )
    expected = [
        (1, 1, 0, 1, 0, 1, 0.5),
        (2, 0, 1, 1, 0, 0, 0),
        (3, 0, 0, 0, 1, None, None),
    ]
    assert_rows(hit_rates_df, [("price", "Tin", *row) for row in expected])


def test_late_report_updates_next_row_and_duplicate_counts_as_added(
    spark, run, tmp_path
):
    reports = [
        {"date": "1/1/2024", "value": 1},
        {"date": "1/3/2024", "value": 3},
        {"date": "1/2/2024", "value": 2, **LATE_LOAD_FIELDS},
    ]
    tables = {
        "supply_reports": (reports, {"feed": "agri"}),
        "news_stories": ([{}, LATE_LOAD_FIELDS], {"feed": "mining"}),
    }
    counts_df = run(
        "dataset_version_diff", options={"output_dir": f"{tmp_path}/out"}, **tables
    )
    expected = [
        ("supply_detail", 2, 3, 2, 1),
        ("agri_balance", 2, 3, 1, 0),
        ("mining_news", 1, 2, 1, 0),
    ]
    assert_rows(counts_df.filter("current_rows > 0"), expected)
    changes_df = spark.read.parquet(f"{tmp_path}/out/supply_detail_changes")
    expected = [(2, 1, 1, 0), (3, 2, 1, 0), (3, 1, 0, 1)]
    assert_rows(
        changes_df.select("current_value", "previous_value", "added", "removed"),
        expected,
    )


def test_late_agri_report_updates_previous_report_across_years(run, tmp_path):
    reports = [
        {"calendar_year": 2019, "value": 0},
        {"calendar_year": 2024, "value": 30},
    ]
    reports += [
        {"calendar_year": 2021, "value": value, **LATE_LOAD_FIELDS}
        for value in (20, 10, None)
    ]
    options = {"output_dir": f"{tmp_path}/out"}
    result_df = run(
        "agri_previous_reports",
        options=options,
        supply_reports=(reports, {"feed": "agri", "month": 1}),
    )
    expected = [
        (2019, 0, None, None, None),
        (2021, 20, 2019, 20, None),
        (2024, 30, 2021, 10, 50),
    ]
    assert_rows(
        result_df.select(
            "calendar_year", "value", "prev_year", "monthly_change", "percent_change"
        ),
        expected,
    )
    assert [
        path.name for path in tmp_path.glob("out/_history/*/done/*/replaced/*")
    ] == ["quarter=2024-01-01"]
    assert result_df.schema["country_name"].metadata == {"geo_role": "country"}


def test_actors_are_assigned_most_frequent_region_of_their_country(run):
    locations = [
        ("NA", "West", "Other name"),
        ("NA", "East", None),
        ("NA", "", None),
        ("NA", "", None),
        ("SU", None, "Sudland"),
    ]
    events = [
        dict(
            zip(
                [
                    "location_country",
                    "location_country_region",
                    "location_country_name",
                ],
                location,
            )
        )
        for location in locations
    ]
    events.append(
        {
            "subject_country": "NA",
            "object_country": "SU",
            "location_country": "",
            "location_country_region": "Void",
        }
    )
    events.append({"subject_country": ""})
    enriched_df = run(
        "event_actor_regions", {"country": {"NA": "Norland"}}, geo_events=events
    )
    columns = [
        f"{actor}_country_{suffix}"
        for actor in ("subject", "object")
        for suffix in ("name", "region")
    ]
    actor_regions_df = enriched_df.filter("subject_country IS NOT NULL").select(columns)
    assert_rows(actor_regions_df, [("Norland", "East", "Sudland", None), (None,) * 4])


def test_goods_mappings_conflict_only_when_names_differ(run):
    lines = [{"customsitem_6_digits": "090111", "quantity": "2"}] * 2 + [
        {"category": "tin", "customsitem_8_digits": "8"}
    ]
    crosswalk = [
        {"hs_code": "90111", "mapped_commodity_name": name}
        for name in ("coffee", "Coffee", "Coffee", None)
    ]
    code_maps = {
        "hs6": {"090111": "Coffee"},
        "category": {"tin": "Tin"},
        "hs8": {"8": "Tin"},
    }
    conflicts_df = run(
        "goods_map_conflicts",
        code_maps,
        customs_lines=lines,
        commodity_crosswalk=crosswalk,
    )
    assert_rows(
        conflicts_df,
        [(None, None, "090111", None, None, "Coffee", "Coffee; coffee", 2, 2, 4)],
    )


def test_nowcast_averages_last_three_filings_with_missing_commodity_as_zero(run):
    rows = [
        (1, 1, 800110, 900),
        (1, 2, 800110, 30),
        (1, 3, 1, 5),
        (1, 5, 800110, 60),
        (2, 4, 800110, 7),
        (2, 6, 800110, -1),
    ]
    rows = [
        {
            "reportercode": reporter,
            "period": f"20240{month}",
            "cmdcode": code,
            "netwgt": weight,
        }
        for reporter, month, code, weight in rows
    ]
    expected = [(1, 900, 0), (2, 30, 0), (3, 0, 0), (4, 7, 310), (5, 60, 7), (6, 0, 30)]
    assert_rows(
        run("export_nowcast", {"hs6": {"800110": "Tin"}}, trade_exports=rows),
        [
            (
                "Tin",
                date(2024, month, 1),
                reported,
                estimated,
                reported + estimated,
                int(estimated > 0),
            )
            for month, reported, estimated in expected
        ],
    )


def test_cost_bridge_decomposes_change_into_four_components(run):
    lines = [
        ("2023", None, "10", "90", "10"),
        ("2024", None, "12", "180", "?"),
        ("2023", "A", "1", "7", None),
    ]
    lines += [("2024", "B", "1", "5", None), ("2024", "C", "1", "0", "99")]
    lines = [
        dict(zip(["year", "origin_country", "quantity", "currencyamount", "vat"], line))
        for line in lines
    ]
    bridge_df = run(
        "import_cost_bridge",
        {"category": {"tin": "Tin"}},
        customs_lines=(lines, {"category": "tin", "month": "2"}),
    )
    assert_rows(bridge_df, [("Tin", None, date(2024, 2, 1), 185, 107, 20, 60, 5, 7)])


def test_events_within_three_days_corroborate_story_across_quarters(run):
    event_rows = [
        {"date": day}
        for day in ("2024-03-28", "2024-03-29", "2024-04-04", "2024-04-05")
    ]
    events = event_rows, {"location_country_name": "Norland", "category": "port strike"}
    news = make_news_stories(
        ("1/4/2024", "PORT_STRIKE"),
        ("1/4/2024 9:0:0", "PORT_STRIKE"),
        ("1/4/2024", "FLOOD"),
        ("1/4/2024", None),
    )
    expected = [("PORT_STRIKE", 2, 2, date(2024, 3, 29)), ("FLOOD", 1, 0, None)]
    assert_rows(
        run("stream_news_corroboration", news_stories=news, geo_events=events).drop(
            "country", "news_day"
        ),
        expected,
    )
