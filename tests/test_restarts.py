"""Tests that streams, merges and refreshes produce the same tables regardless of input batching or interruptions."""

import os
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from chokepoint.catalog import JOBS
from chokepoint.plans.commentary.notes import (
    AGRI_OUTLOOK,
    FREIGHT_SUMMARIES,
    agri_outlook,
    freight_summaries,
)
from chokepoint.plans.customs import sql as customs_sql
from chokepoint.plans.customs.tables import customs_month_reload
from chokepoint.plans.overview.refresh import Refresh, Step
from chokepoint.plans.prices import sql as prices_sql
from chokepoint.plans.prices.upkeep import current_bars_table, merge_bars
from chokepoint.plans.supply import sql as supply_sql
from chokepoint.plans.supply.farm import (
    merge_revisions,
    number_versions,
    read_versions,
    revisions_table,
)
from chokepoint.plans.trade import sql as trade_sql
from chokepoint.sources.stored import StoredTable
from chokepoint.streaming import sql as streaming_sql
from chokepoint.streaming.events import stream_event_bursts
from chokepoint.streaming.markets import stream_freight_ingest
from chokepoint.streaming.supplies import stream_oil_latest
from tests.support import (
    assert_matches_sql,
    assert_rows,
    append_raw_file,
    create_raw_df,
    create_raw_table,
    collect_tuples,
)

# Maps each incremental job to its raw source table and the reference SQL for its expected final output.
INCREMENTAL_JOBS = {
    "stream_weekly_price_bars": ("price_bars", streaming_sql.WEEKLY_PRICE_BARS),
    "stream_news_windows": ("news_stories", streaming_sql.NEWS_WINDOWS),
    "stream_import_totals": ("customs_lines", streaming_sql.IMPORT_TOTALS),
    "stream_oil_latest": ("supply_reports", streaming_sql.LATEST_OIL_FIGURES),
    "stream_freight_ingest": ("freight_quotes", streaming_sql.DISTINCT_FREIGHT_QUOTES),
    "stream_event_bursts": ("geo_events", streaming_sql.EVENT_BURSTS),
    "stream_news_corroboration": ("geo_events", streaming_sql.NEWS_CORROBORATION),
    "agri_previous_reports": ("supply_reports", supply_sql.AGRI_PREVIOUS_REPORTS),
    "price_bar_upsert": ("price_bars", prices_sql.PRICE_BAR_UPSERT),
    "customs_month_reload": ("customs_lines", customs_sql.CUSTOMS_MONTH_RELOAD),
    "export_totals_merge": ("trade_exports", trade_sql.EXPORT_TOTALS_MERGE),
    "supply_revision_history": ("supply_reports", supply_sql.SUPPLY_REVISION_HISTORY),
}


@pytest.mark.parametrize("name", INCREMENTAL_JOBS)
def test_failure_after_write_does_not_lose_or_duplicate_rows(
    spark, rough_dir, tmp_path, monkeypatch, name
):
    table_name, reference_sql = INCREMENTAL_JOBS[name]
    rows = pq.read_table(f"{rough_dir}/{table_name}.parquet")
    first_batch_mask = pc.second(rows["loaded_at"]).to_numpy() % 2 == 0
    raw_dir = tmp_path / "raw"
    output_dir = str(tmp_path / "out")
    for other_table in {"code_maps", "news_stories"} - {table_name}:
        shutil.copytree(
            f"{rough_dir}/{other_table}.parquet", raw_dir / f"{other_table}.parquet"
        )

    append_raw_file(raw_dir, table_name, rows.filter(first_batch_mask))
    JOBS[name](spark, str(raw_dir), output_dir)
    append_raw_file(raw_dir, table_name, rows.filter(~first_batch_mask))
    original_write = StoredTable._write

    def write_then_fail(*args):
        original_write(*args)
        raise InterruptedError("stopped")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(StoredTable, "_write", write_then_fail)
        JOBS[name](spark, str(raw_dir), output_dir)
    assert_matches_sql(
        JOBS[name](spark, str(raw_dir), output_dir), raw_dir, reference_sql
    )

    committed_writes = set(Path(output_dir).glob("_history/*/done/*"))
    JOBS[name](spark, str(raw_dir), output_dir)
    assert set(Path(output_dir).glob("_history/*/done/*")) == committed_writes


@pytest.mark.parametrize(
    "name", [name for name in INCREMENTAL_JOBS if not name.startswith("stream_")]
)
def test_merge_processes_every_file_regardless_of_load_timestamps(
    spark, tiny_dir, tmp_path, name
):
    table_name, reference_sql = INCREMENTAL_JOBS[name]
    rows = pq.read_table(f"{tiny_dir}/{table_name}.parquet").sort_by("loaded_at")
    older_rows = rows[: len(rows) // 2]
    newer_rows = rows[len(rows) // 2 :]
    column_index = rows.schema.get_field_index("loaded_at")
    future_rows = newer_rows.set_column(
        column_index, "loaded_at", pa.array([datetime(2999, 1, 1)] * len(newer_rows))
    )
    append_raw_file(tmp_path, "code_maps", create_raw_table("code_maps", []))
    # Newer rows arrive first, followed by older rows and more rows with an already merged load timestamp.
    for batch in ([newer_rows, future_rows[::2]], [older_rows, future_rows[1::2]]):
        for file_rows in batch:
            append_raw_file(tmp_path, table_name, file_rows)
        result_df = JOBS[name](spark, str(tmp_path), str(tmp_path / "out"))
    assert_matches_sql(result_df, tmp_path, reference_sql)


def test_late_event_in_backdated_file_merges_bursts_across_quarters(spark, tmp_path):
    def run_stream():
        return stream_event_bursts(spark, str(tmp_path), str(tmp_path / "out")).drop(
            "subject"
        )

    old_date = date(2020, 1, 1)
    start_date = date(2023, 12, 29)
    end_date = date(2024, 1, 4)
    rows = [
        {"date": str(old_date)},
        {"date": str(start_date), "event_count": "5"},
        {"date": str(end_date)},
    ]
    append_raw_file(
        tmp_path, "geo_events", create_raw_table("geo_events", rows, subject="A")
    )
    assert_rows(
        run_stream(),
        [
            (old_date, old_date, 1, 1),
            (start_date, start_date, 1, 5),
            (end_date, end_date, 1, 1),
        ],
    )
    append_raw_file(
        tmp_path,
        "geo_events",
        create_raw_table("geo_events", [{"date": "2024-01-01"}], subject="A"),
    )
    os.utime(tmp_path / "geo_events.parquet" / "part-0001.parquet", (1e9, 1e9))
    assert_rows(
        run_stream(), [(old_date, old_date, 1, 1), (start_date, end_date, 3, 7)]
    )
    replaced_partitions = {
        path.name
        for path in tmp_path.glob("out/_history/event_bursts/done/*/replaced/quarter=*")
    }
    assert replaced_partitions == {"quarter=2023-10-01", "quarter=2024-01-01"}


def test_late_event_rewrites_only_partitions_of_affected_bursts(spark, tmp_path):
    def ingest_events(*days):
        append_raw_file(
            tmp_path,
            "geo_events",
            create_raw_table(
                "geo_events", [{"date": str(day)} for day in days], subject="A"
            ),
        )
        return (
            stream_event_bursts(spark, str(tmp_path), str(tmp_path / "out"))
            .filter("subject = 'A'")
            .drop("subject")
        )

    burst_dates = [date(2022, 3, 30) + timedelta(3 * step) for step in range(40)]
    recent_date = date(2024, 5, 1)
    append_raw_file(
        tmp_path,
        "geo_events",
        create_raw_table("geo_events", [{"date": "2022-05-01"}], subject="B"),
    )
    ingest_events(*burst_dates, recent_date)
    late_event_date = date(2022, 3, 27)
    assert_rows(
        ingest_events(late_event_date),
        [(late_event_date, burst_dates[-1], 41, 41), (recent_date, recent_date, 1, 1)],
    )
    assert_rows(
        ingest_events("undated"),
        [(late_event_date, burst_dates[-1], 41, 41), (recent_date, recent_date, 1, 1)],
    )
    replaced_partitions = {
        path.name
        for path in tmp_path.glob("out/_history/event_bursts/done/*/replaced/quarter=*")
    }
    assert replaced_partitions == {"quarter=2022-07-01"}


def test_oil_stream_applies_late_correction_to_previous_value(spark, tmp_path):
    for month, value, load_month in [
        (2, "10", 2),
        (3, "30", 3),
        (2, "20", 5),
        (2, "99", 4),
        (1, "1", 6),
    ]:
        row = {
            "date": f"2024-{month}",
            "obs_value": value,
            "loaded_at": datetime(2024, load_month, 1),
        }
        append_raw_file(
            tmp_path,
            "supply_reports",
            create_raw_table("supply_reports", [row], feed="oil", unit_measure="KBD"),
        )
    latest_df = stream_oil_latest(spark, str(tmp_path), files_per_batch=2)
    assert_rows(
        latest_df, [(None, None, None, date(2024, 3, 1), 30, date(2024, 2, 1), 20, 50)]
    )


def test_running_stream_processes_new_files(spark, tmp_path):
    def append_report(month):
        row = {"date": f"2024-{month}", "obs_value": str(month)}
        append_raw_file(
            tmp_path,
            "supply_reports",
            create_raw_table("supply_reports", [row], feed="oil", unit_measure="KBD"),
        )

    append_report(1)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_oil_latest, spark, str(tmp_path), every="200 milliseconds"
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.05)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            append_report(2)
            query.processAllAvailable()
            # The previous call may return based on a file listing that started before the new file was written.
            query.processAllAvailable()
        finally:
            query.stop()
    assert_rows(future.result().select("current_value", "previous_value"), [(2, 1)])


def test_rows_without_valid_date_are_quarantined(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    quotes = [{"date": "?"}, {}, {"date": "1/1/2024"}]
    append_raw_file(
        tmp_path,
        "freight_quotes",
        create_raw_table("freight_quotes", quotes, feed="dirty"),
    )
    append_raw_file(
        tmp_path,
        "customs_lines",
        create_raw_table(
            "customs_lines", [{"month": "13"}, {}, {"month": "1"}], year="2024"
        ),
    )
    assert stream_freight_ingest(spark, str(tmp_path), output_dir).count() == 1
    assert customs_month_reload(spark, str(tmp_path), output_dir).count() == 1
    assert_rows(
        StoredTable.open(spark, output_dir, "undated_freight_quotes")
        .read()
        .select("date"),
        [("?",), (None,)],
    )
    assert_rows(
        StoredTable.open(spark, output_dir, "customs_quarantine")
        .read()
        .select("month"),
        [("13",), (None,)],
    )


def test_customs_batch_writes_only_affected_month_partitions(spark, tmp_path):
    late_load = {"loaded_at": datetime(2025, 4, 1)}
    rows = [
        {"month": "1"},
        {"month": "2"},
        {"month": "02", **late_load},
        {"month": "3", **late_load},
        {"month": "3", **late_load},
    ]
    append_raw_file(
        tmp_path,
        "customs_lines",
        create_raw_table("customs_lines", rows[:2], year="2024"),
    )
    customs_month_reload(spark, str(tmp_path), str(tmp_path / "out"))
    initial_files = set(tmp_path.glob("out/customs_by_month/*/*.parquet"))
    append_raw_file(
        tmp_path,
        "customs_lines",
        create_raw_table("customs_lines", rows[2:], year="2024"),
    )
    months_df = customs_month_reload(spark, str(tmp_path), str(tmp_path / "out"))
    expected = [(1, 0, "untouched"), (2, 1, "amended"), (2, 2, "new")]
    assert_rows(months_df.select("line_count", "added_lines", "change"), expected)
    changed_files = (
        set(tmp_path.glob("out/customs_by_month/*/*.parquet")) ^ initial_files
    )
    assert sorted(path.parent.name for path in changed_files) == [
        "report_date=2024-02-01",
        "report_date=2024-03-01",
    ]


@pytest.mark.parametrize("order", ["first second first", "second first second"])
def test_price_bar_upsert_is_idempotent_and_order_independent(spark, tmp_path, order):
    batches = {
        "first": [
            {"date": "1/1/2024", "open": 1, "close": 9},
            {"date": "1/7/2024", "close": 2},
        ],
        "second": [
            {"date": "2024-01-01", "close": 3, "loaded_at": datetime(2025, 2, 1)},
            {"date": "1/7/2024"},
        ],
    }
    table = current_bars_table(spark, str(tmp_path))
    for attempt, name in enumerate(order.split()):
        merge_bars(
            table,
            create_raw_df(spark, "price_bars", batches[name], feed="digital"),
            f"attempt-{attempt}",
        )
    assert_rows(table.read().select("open", "close"), [(None, 3), (None, 2)])


def create_agri_reports_df(spark, values_by_load_day):
    rows = [
        {"value": value, "loaded_at": datetime(2024, 1, day)}
        for day, value in values_by_load_day.items()
    ]
    return create_raw_df(spark, "supply_reports", rows, feed="agri")


def test_out_of_order_revision_splits_existing_version(spark, tmp_path):
    table = revisions_table(spark, str(tmp_path))
    merge_revisions(
        table, create_agri_reports_df(spark, {1: 5, 3: 5, 4: None, 5: None}), "first"
    )
    merge_revisions(table, create_agri_reports_df(spark, {2: 6}), "older")
    versions_df = read_versions(table).select(
        "version", "value", F.day("valid_from"), F.day("valid_to"), "is_current"
    )
    assert_rows(
        versions_df,
        [
            (1, 5, 1, 2, False),
            (2, 6, 2, 3, False),
            (3, 5, 3, 4, False),
            (4, None, 4, None, True),
        ],
    )


def test_slicing_preserves_version_numbers_for_key_with_many_revisions(spark):
    revisions_df = create_agri_reports_df(
        spark, {day: day // 3 % 4 or None for day in range(1, 32)}
    )
    revisions_df = revisions_df.withColumns(
        {"valid_from": col("loaded_at"), "quarter": lit(date(2024, 1, 1))}
    )
    assert_rows(
        number_versions(revisions_df, task_rows=5),
        collect_tuples(number_versions(revisions_df)),
    )


def test_refresh_resumes_only_incomplete_run_with_unchanged_input(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    executed_jobs = []
    failing_jobs = set()

    def instrument_job(job):
        def wrapper(*args):
            if job in failing_jobs:
                raise InterruptedError
            executed_jobs.append(job)
            return job(*args)

        return wrapper

    def run_refresh():
        executed_jobs.clear()
        refresh = Refresh(spark, "notes", str(raw_dir), str(tmp_path / "out"))
        steps = [
            Step(AGRI_OUTLOOK, instrument_job(agri_outlook)),
            Step(FREIGHT_SUMMARIES, instrument_job(freight_summaries)),
        ]
        tables = refresh.build(steps)
        refresh.complete()
        return [table.count() for table in tables.values()]

    def run_interrupted_refresh():
        failing_jobs.add(freight_summaries)
        with pytest.raises(InterruptedError):
            run_refresh()
        failing_jobs.clear()

    notes = create_raw_table("market_notes", [{"feed": "agri"}, {"feed": "freight"}])
    append_raw_file(raw_dir, "market_notes", notes)
    run_interrupted_refresh()
    assert run_refresh() == [1, 1] and executed_jobs == [freight_summaries]
    assert run_refresh() == [1, 1] and len(executed_jobs) == 2
    run_interrupted_refresh()
    append_raw_file(raw_dir, "market_notes", notes)
    assert run_refresh() == [2, 2] and len(executed_jobs) == 2
