"""Tests for merging batches into the agri table that links each report to the previous one. All reports are synthetic."""

from datetime import datetime
from functools import partial

import pytest

from chokepoint.operators.ordering import slice_long_series
from chokepoint.plans.supply import previous
from chokepoint.plans.supply import sql as supply_sql
from chokepoint.session import stage
from chokepoint.settings import TASK_ROWS
from chokepoint.sources.stored import StoredTable
from tests.support import (
    assert_matches_sql,
    assert_rows,
    append_raw_file,
    create_raw_df,
    create_raw_table,
)
from tests.test_versions import count_shuffled_rows

LATE_LOADED_AT = datetime(2025, 5, 1)


def make_report(year, month, value, **overrides):
    return {
        "calendar_year": year,
        "month": month,
        "value": value,
        "date": f"1/{month}/{year}",
        **overrides,
    }


def stage_report_batch(spark, reports):
    df = create_raw_df(spark, "supply_reports", reports).withColumnRenamed(
        "date", "curr_date"
    )
    quarter_expr = "trunc(make_date(calendar_year, month, 1), 'quarter') AS quarter"
    return stage(
        df.selectExpr(
            *previous.SERIES, *previous.PERIOD, quarter_expr, *previous.PRECEDENCE
        ).coalesce(1)
    )


def history(num_series, years):
    return [
        make_report(year, month, month, commodity_code=code)
        for code in range(num_series)
        for year in years
        for month in range(1, 13)
    ]


def get_final_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().executedPlan()


def test_initial_batch_is_shuffled_and_sorted_once_before_write(
    spark, tmp_path, monkeypatch
):
    written_dfs = []
    monkeypatch.setattr(
        StoredTable,
        "replace_partitions",
        lambda table, df, label: written_dfs.append(df),
    )
    table = StoredTable(
        spark, f"{tmp_path}/table", previous.AGRI_PREVIOUS_REPORTS.schema(), "quarter"
    )
    reports_df = stage_report_batch(spark, history(10, [2024]))
    previous.merge_reports(table, reports_df, "first")
    (linked_df,) = written_dfs
    assert linked_df.inputFiles() == reports_df.inputFiles()
    plan = get_final_plan(linked_df)
    assert count_shuffled_rows(plan) == 120
    assert plan.toString().count(" Sort [") == 1


def test_skewed_series_is_deduplicated_before_shuffle(spark, monkeypatch):
    captured_dfs = []

    def capture_and_slice(df, *args):
        captured_dfs.append(df)
        return slice_long_series(df, *args, task_rows=50)

    monkeypatch.setattr(previous, "slice_long_series", capture_and_slice)
    linked_df = previous.link_previous_reports(
        stage_report_batch(
            spark, [make_report(2024, 1, value) for value in range(1000)]
        )
    )
    assert_rows(linked_df.select("value", "value_prev"), [(999, None)])
    assert (
        sum(
            count_shuffled_rows(get_final_plan(df)) for df in (*captured_dfs, linked_df)
        )
        <= 3
    )


def test_months_before_incoming_batch_are_not_shuffled(spark, configured):
    stored_df = stage(
        previous.link_previous_reports(
            stage_report_batch(spark, history(10, range(2015, 2025)))
        ).coalesce(1)
    )
    corrections = [
        make_report(2024, 11, 20, commodity_code=code, loaded_at=LATE_LOADED_AT)
        for code in range(10)
    ]
    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        changed_df = previous.get_changed_reports(
            stored_df, stage_report_batch(spark, corrections)
        )
        assert count_shuffled_rows(get_final_plan(changed_df)) < stored_df.count() / 10
    assert_rows(
        changed_df.select("month", "value", "value_prev"),
        [(11, 20, 10), (12, 12, 20)] * 10,
    )


@pytest.mark.parametrize("task_rows", [2, TASK_ROWS])
def test_merge_matches_full_rebuild_with_nulls_duplicates_and_extreme_years(
    spark, tmp_path, monkeypatch, task_rows
):
    def merge_batch(reports):
        append_raw_file(
            tmp_path,
            "supply_reports",
            create_raw_table("supply_reports", reports, feed="agri"),
        )
        already_replaced = set(tmp_path.glob("out/_history/*/done/*/replaced/*"))
        result_df = previous.agri_previous_reports(
            spark, str(tmp_path), f"{tmp_path}/out", cutoffs=()
        )
        assert_matches_sql(result_df, tmp_path, supply_sql.AGRI_PREVIOUS_REPORTS)
        return {
            path.name
            for path in set(tmp_path.glob("out/_history/*/done/*/replaced/*"))
            - already_replaced
        }

    monkeypatch.setattr(
        previous, "slice_long_series", partial(slice_long_series, task_rows=task_rows)
    )
    invalid_batch = [make_report(None, 1, 1), make_report(2024, 13, 1)]
    first_batch = [
        make_report(-5, 1, 1),
        make_report(2019, 12, None, date=None),
        make_report(2024, 3, 0),
        make_report(2024, 7, 7),
    ]
    first_batch += [
        make_report(2024, 7, 7),
        make_report(99_999, 1, 9),
        make_report(2010, 1, 4, country_code=""),
    ]
    assert (
        merge_batch(invalid_batch)
        == merge_batch(first_batch)
        == merge_batch(first_batch)
        == merge_batch(invalid_batch)
        == set()
    )
    # Reloading a report with the same value updates its load timestamp but leaves the next report unchanged.
    assert merge_batch([make_report(2024, 3, 0, loaded_at=LATE_LOADED_AT)]) == {
        "quarter=2024-01-01"
    }
    late_batch = [
        make_report(2020, 1, 2),
        make_report(2020, 1, None),
        make_report(2024, 3, 50),
        make_report(2025, 1, 8, country_code=""),
    ]
    assert merge_batch(late_batch) == {"quarter=2024-01-01"}
    assert merge_batch([make_report(2024, 7, 7, unit_id=1)]) == {"quarter=2024-07-01"}
    assert merge_batch([make_report(0, 1, 3)]) == {
        "quarter=__HIVE_DEFAULT_PARTITION__",
        "quarter=2019-10-01",
    }
