"""Tests for job behaviour beyond row contents: IDs, ordering, views, geo roles, side outputs, query plans and the CLI."""

import re
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from chokepoint import cli
from chokepoint.catalog import JOBS
from chokepoint.plans.customs.lines import aggregate_monthly_quantities
from chokepoint.plans.customs.tables import decode_lines
from chokepoint.plans.dimensions.crosswalk import read_crosswalk
from chokepoint.plans.freight.validation import (
    ACCEPTED_QUOTES,
    UnparseableQuotesError,
    freight_quote_validation,
)
from chokepoint.plans.news.tables import combine_news, number_mining_news
from chokepoint.plans.overview.sql import RISK_BOARD
from chokepoint.plans.prices.bars import get_daily_bars
from chokepoint.plans.prices.history import enrich_prices
from chokepoint.plans.prices.score import resample_weekly
from chokepoint.plans.supply.changes import detail_supply
from chokepoint.plans.trade.tables import enrich_exports
from chokepoint.session import checkpoint, stage
from chokepoint.sources.datasets import GEO_ROLE
from chokepoint.sources.files import input_files
from chokepoint.sources.raw import fingerprint_raw_tables, read_table, read_tables
from chokepoint.sources.stored import StoredTable
from tests.support import (
    assert_matches_sql,
    assert_rows,
    append_raw_file,
    create_raw_df,
    create_raw_table,
    collect_tuples,
)


@pytest.fixture
def plan(capsys):
    """Return a function that captures a DataFrame's physical plan as a string."""

    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_combine_news_assigns_recent_ids_and_preserves_historic_ids(spark):
    rows = [
        {"feed": "historic", "id": 7},
        {"feed": "historic"},
        *[{"feed": "recent", "id": 1}] * 3,
    ]
    rows += [
        {"feed": "recent", "commodity": "BAID"},
        {"feed": "recent", "date": ""},
        {"feed": "mining"},
    ]
    stories_df = create_raw_df(
        spark, "news_stories", rows, title="t", commodity="tea", date="unreadable"
    )
    assert_rows(
        combine_news(stories_df).select("id"),
        [(7,), (None,), (900_000_001,), (900_000_002,), (900_000_003,)],
    )


def test_mining_news_ids_are_ordered_by_raw_date_string(spark):
    date_strings = ["n/a", "31/01/2023", "02/02/2025", "02/02/2025", "", None]
    stories_df = create_raw_df(
        spark,
        "news_stories",
        [{"date": text, "url": text} for text in reversed(date_strings)],
        feed="mining",
    )
    assert_rows(
        number_mining_news(stories_df).select("id", "link"), enumerate(date_strings, 1)
    )


def test_price_history_is_sorted_view_over_raw_files(spark, rough_dir):
    JOBS["price_history"](spark, rough_dir)
    view_df = spark.table("price_history")
    sort_keys = [
        (day is None, day and -day.toordinal(), symbol is None, symbol)
        for symbol, day, *_ in collect_tuples(view_df)
    ]
    assert sort_keys == sorted(sort_keys)
    assert all("/price_bars.parquet/" in path for path in view_df.inputFiles())


def test_live_events_view_reflects_new_files_and_has_geo_role_metadata(spark, tmp_path):
    events = create_raw_table(
        "geo_events", [{"feed": "live", "loc_lat": "12.5"}, {"feed": "archive"}]
    )
    append_raw_file(tmp_path, "geo_events", events)
    cli.run_job(spark, "geo_events_live", str(tmp_path), str(tmp_path / "out"), {})
    append_raw_file(tmp_path, "geo_events", events)
    spark.sql("REFRESH TABLE geo_events_live")
    assert_rows(spark.sql("SELECT loc_lat FROM geo_events_live"), [(12.5,), (12.5,)])
    assert not (tmp_path / "out").exists()
    schema = spark.table("geo_events_live").schema
    roles = [
        schema[name].metadata.get(GEO_ROLE)
        for name in ("loc_lat", "loc_lon", "subject_country", "title")
    ]
    assert roles == ["latitude", "longitude", "country", None]


def test_mining_scores_are_sorted_descending(spark, sample_dir):
    scores = [
        row.score for row in JOBS["mining_news_score"](spark, sample_dir).collect()
    ]
    assert scores == sorted(scores, reverse=True)


def test_risk_board_from_stored_scores_matches_full_recompute(
    spark, tiny_dir, tmp_path
):
    JOBS["score_refresh"](spark, tiny_dir, str(tmp_path))
    assert_matches_sql(
        JOBS["risk_board"](spark, str(tmp_path), from_stored=True), tiny_dir, RISK_BOARD
    )


def test_digital_forecasts_are_also_written_with_legacy_schema(
    spark, tiny_dir, tmp_path
):
    current_df = JOBS["digital_forecasts"](spark, tiny_dir, str(tmp_path))
    legacy_df = StoredTable.open(
        spark, str(tmp_path), "digital_forecasts_legacy"
    ).read()
    assert_rows(legacy_df, collect_tuples(current_df.drop("forecast_change")))


def test_price_bars_are_accepted_or_rejected_with_first_failed_rule(spark, tmp_path):
    invalid_cases = [
        ("missing_key", {"symbol": None, "date": "?"}),
        ("bad_date", {"date": "31/02/2024", "close": None}),
        ("missing_close", {"close": None, "low": -1}),
        ("not_positive", {"open": 0, "close": 9}),
        ("high_below_low", {"high": 1, "low": 2, "close": 9}),
        ("conflict", {"date": "2/1/2024"}),
        ("conflict", {"date": "2024-01-02", "close": 6}),
    ]
    valid_bar = {
        "feed": "digital",
        "symbol": "T",
        "commodity": "tin",
        "date": "1/1/2024",
        "close": 5,
    }
    append_raw_file(
        tmp_path,
        "price_bars",
        create_raw_table(
            "price_bars", [{}, {}, *(row for _, row in invalid_cases)], **valid_bar
        ),
    )
    rejected_df = JOBS["price_bar_validation"](spark, str(tmp_path), str(tmp_path))
    assert_rows(
        rejected_df.select("reason"), [(reason,) for reason, _ in invalid_cases]
    )
    accepted_df = StoredTable.open(spark, str(tmp_path), "accepted_price_bars").read()
    assert_rows(accepted_df.select("date", "close"), [(date(2024, 1, 1), 5)] * 2)


def test_strict_freight_validation_raises_and_preserves_accepted_table(spark, tmp_path):
    data_dir = str(tmp_path)
    append_raw_file(
        tmp_path,
        "freight_quotes",
        create_raw_table("freight_quotes", [{"feed": "index", "close": "1,250"}]),
    )
    assert freight_quote_validation(spark, data_dir, data_dir, strict=True).isEmpty()
    append_raw_file(
        tmp_path,
        "freight_quotes",
        create_raw_table(
            "freight_quotes", [{"price": "1,250"}, {"price": "3"}], feed="clean"
        ),
    )
    with pytest.raises(UnparseableQuotesError, match="price '1,250'"):
        freight_quote_validation(spark, data_dir, data_dir, strict=True)
    assert_rows(
        ACCEPTED_QUOTES.table(spark, data_dir).read().select("close"), [(1250,)]
    )


def test_lookup_joins_do_not_shuffle_facts_when_auto_broadcast_is_disabled(
    spark, tiny_dir, plan, configured
):
    table_names = (
        "customs_lines",
        "price_bars",
        "trade_exports",
        "trade_releases",
        "code_maps",
    )
    lines_df, bars_df, exports_df, releases_df, code_maps_df = read_tables(
        spark, tiny_dir, *table_names
    )
    crosswalk = read_crosswalk(spark, tiny_dir)
    # A checkpoint has no size statistics, so Spark plans it as a large table.
    exports_df = checkpoint(exports_df)
    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "hashpartitioning" not in plan(decode_lines(lines_df, code_maps_df))
        for enriched_df in (
            enrich_prices(bars_df, crosswalk),
            enrich_exports(exports_df, releases_df, code_maps_df, crosswalk),
        ):
            shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan(enriched_df))
            assert shuffle_inputs and not any(
                re.search("close#|netwgt#", columns) for columns in shuffle_inputs
            )


def test_small_releases_file_with_high_row_count_is_not_broadcast(
    spark, tiny_dir, plan
):
    exports_df, releases_df, code_maps_df = read_tables(
        spark, tiny_dir, "trade_exports", "trade_releases", "code_maps"
    )
    release_columns = (
        lit(value).cast(dtype).alias(name)
        for value, (name, dtype) in zip(releases_df.first(), releases_df.dtypes)
    )
    duplicated_df = stage(spark.range(2_000_000).select(*release_columns))
    assert sum(size for _, size, _ in input_files(duplicated_df)) < 1_000_000
    enriched_df = enrich_exports(
        exports_df, duplicated_df, code_maps_df, read_crosswalk(spark, tiny_dir)
    )
    assert re.findall(r"\) (\w+Join)\nLeft keys \[2\]", plan(enriched_df)) == [
        "SortMergeJoin"
    ]


def test_scans_use_predicate_pushdown_and_column_pruning(spark, tiny_dir, plan):
    bars_df, lines_df, code_maps_df = read_tables(
        spark, tiny_dir, "price_bars", "customs_lines", "code_maps"
    )
    prices_plan = plan(resample_weekly(get_daily_bars(bars_df, ["commodity"])))
    assert "EqualTo(feed,commodity)" in prices_plan and "loaded_at" not in prices_plan
    read_schema = "year:string,month:string,category:string,customsitem_8_digits:string,quantity:string"
    assert f"ReadSchema: struct<{read_schema}>" in plan(
        aggregate_monthly_quantities(lines_df, code_maps_df)
    )


def test_filtered_date_column_is_parsed_once(spark, tiny_dir, plan):
    assert plan(JOBS["latest_prices"](spark, tiny_dir)).count(", d/M/yyyy,") == 1


def test_largest_plans_have_no_nested_loop_joins_or_python_udfs(spark, tiny_dir, plan):
    input_dfs = read_tables(spark, tiny_dir, "supply_reports", "code_maps")
    detail_df = detail_supply(*input_dfs, read_crosswalk(spark, tiny_dir))
    for result_df in (detail_df, JOBS["risk_board"](spark, tiny_dir)):
        assert not re.search("CartesianProduct|NestedLoop|EvalPython", plan(result_df))


def test_cli_list_run_and_query_commands(spark, sample_dir, tmp_path, capsys):
    cli.main(["list"])
    list_output = capsys.readouterr().out
    assert all(name in list_output for name in JOBS)
    cli.main(
        [
            "run",
            "latest_prices",
            "--input",
            sample_dir,
            "--output",
            str(tmp_path),
            "--set",
            "as_of=2025-03-01",
        ]
    )
    stored_df = StoredTable.open(spark, str(tmp_path), "latest_prices").read()
    assert_rows(
        stored_df.selectExpr("date_add(last_day, int(days_stale))").distinct(),
        [(date(2025, 3, 1),)],
    )
    capsys.readouterr()
    query = (
        "SELECT max(days_stale) FROM latest_prices JOIN price_history USING (symbol)"
    )
    cli.main(["query", query, "--input", sample_dir, "--output", str(tmp_path)])
    assert "days_stale" in capsys.readouterr().out


def test_docs_list_every_job_with_its_docstring_summary():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert all(
        f"| `{name}` | {job.__doc__.splitlines()[0]} |" in jobs_doc
        for name, job in JOBS.items()
    )


def test_parse_options_infers_types_from_defaults():
    assert cli.parse_options("news_score", ["smooth=true"]) == {
        "smooth": True,
        "as_of": date.today(),
    }
    assert cli.parse_options("news_score", ["as_of=2025-03-01"]) == {
        "as_of": date(2025, 3, 1)
    }
    assert cli.parse_options("price_bar_upsert", ["cutoffs=2024-01-02"]) == {
        "cutoffs": (datetime(2024, 1, 2),)
    }
    for invalid_option in ("smooth=maybe", "as_of=soon", "colour=red"):
        with pytest.raises(SystemExit, match="takes: as_of, smooth"):
            cli.parse_options("news_score", [invalid_option])


def test_raw_tables_can_be_read_from_catalog(spark, tiny_dir, tmp_path):
    spark.sql(f"CREATE DATABASE feeds LOCATION '{tmp_path}'")
    read_table(spark, tiny_dir, "freight_quotes").write.partitionBy("feed").saveAsTable(
        "feeds.freight_quotes"
    )
    for job in (JOBS["freight_history"], JOBS["stream_freight_ingest"]):
        assert_rows(job(spark, "catalog:feeds"), collect_tuples(job(spark, tiny_dir)))
    initial_fingerprint = fingerprint_raw_tables(spark, "catalog:feeds")
    spark.sql("INSERT INTO feeds.freight_quotes (feed) VALUES ('dirty')")
    assert fingerprint_raw_tables(spark, "catalog:feeds") != initial_fingerprint


def test_raw_table_can_be_partitioned_by_feed(spark, tiny_dir, tmp_path):
    quotes_df = read_table(spark, tiny_dir, "freight_quotes")
    quotes_df.write.partitionBy("feed").parquet(f"{tmp_path}/freight_quotes.parquet")
    for job in (JOBS["freight_history"], JOBS["stream_freight_ingest"]):
        assert_rows(job(spark, str(tmp_path)), collect_tuples(job(spark, tiny_dir)))
