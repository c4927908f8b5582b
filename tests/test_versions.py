"""Tests for diffing two versions of a table without a primary key."""

from datetime import date

import pytest

from chokepoint.plans.overview.versions import (
    diff_rows,
    compare_date_buckets,
    compare_versions,
)
from chokepoint.plans.prices.history import DIGITAL_PRICES
from chokepoint.session import stage
from chokepoint.sources.stored import StoredTable
from tests.support import assert_rows, create_df


def count_shuffled_rows(plan) -> int:
    """Return the total number of shuffle records written by an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    records_written = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if plan.nodeName() == "Exchange"
        else 0
    )
    return records_written + sum(
        count_shuffled_rows(plan.children().apply(i))
        for i in range(plan.children().size())
    )


def counted(rows, scans):
    """Wrap a DataFrame so that each scan increments the `scans` accumulator."""

    def count_scan(batches):
        scans.add(1)
        yield from batches

    return rows.coalesce(1).mapInArrow(count_scan, rows.schema)


@pytest.mark.parametrize("day", ["date", "other"])
def test_diff_avoids_shuffling_full_unchanged_rows_when_all_dates_change(spark, day):
    def create_version_df(start_id):
        return stage(
            spark.range(start_id, start_id + 5000).selectExpr(
                f"id % 10 AS {day}", "sha2(string(id), 256) AS text"
            )
        )

    changes_df = diff_rows(create_version_df(0), create_version_df(100))
    assert (
        sorted((row.added, row.removed) for row in changes_df.collect())
        == [(0, 1)] * 100 + [(1, 0)] * 100
    )
    assert (
        200
        <= count_shuffled_rows(changes_df._jdf.queryExecution().executedPlan())
        <= 210
    )


def test_diff_detects_changes_that_preserve_daily_row_count_and_values(spark):
    schema = "id bigint, date date, a string, b string, value double"
    moved_day, swapped_day, split_day, duplicate_day, noise_day, new_id_day = (
        date(2024, 1, day) for day in range(1, 7)
    )
    removed = [
        (moved_day, "x", None, 1),
        (swapped_day, "x", "y", 1),
        (swapped_day, "z", "y", 2),
        (split_day, "xy", "z", 1),
    ]
    added = [
        (moved_day, None, "x", 1),
        (swapped_day, "x", "y", 2),
        (swapped_day, "z", "y", 1),
        (split_day, "x", "yz", 1),
    ]
    removed += [(None, None, None, None), (noise_day, "z", "y", 1.000001)]
    added += [(None, "", None, None), (noise_day, "z", "y", 1.000002)]
    deduplicated_row = (duplicate_day, "x", "y", 1)
    duplicated_row = (duplicate_day, "z", "y", 1)
    unchanged_row = (new_id_day, "x", "y", float("nan"))
    earlier_rows = [
        *removed,
        deduplicated_row,
        deduplicated_row,
        deduplicated_row,
        duplicated_row,
        unchanged_row,
        (noise_day, "x", "y", 0.1 + 0.2),
    ]
    current_rows = [
        *added,
        deduplicated_row,
        duplicated_row,
        duplicated_row,
        duplicated_row,
        unchanged_row,
        (noise_day, "x", "y", 0.3),
    ]
    changes_df = diff_rows(
        create_df(spark, schema, [(1, *row) for row in earlier_rows]),
        create_df(spark, schema, [(2, *row) for row in current_rows]),
    )
    expected = (
        [(*row, 0, 1) for row in removed]
        + [(*row, 1, 0) for row in added]
        + [(*deduplicated_row, 0, 2), (*duplicated_row, 2, 0)]
    )
    assert_rows(changes_df, expected)


def test_diff_detects_null_position_change_in_array(spark):
    earlier_df, current_df = (
        create_df(spark, "tags array<string>", [(tags,)])
        for tags in (["x", None], [None, "x"])
    )
    assert_rows(
        diff_rows(earlier_df, current_df).selectExpr("tags[0]", "added", "removed"),
        [("x", 0, 1), (None, 1, 0)],
    )


def test_equal_and_empty_versions(spark):
    df, empty_df = (
        create_df(spark, "date string, value double", [("1/1/2024", 1)] * copies)
        for copies in (2, 0)
    )
    assert_rows(diff_rows(df, df), [])
    assert_rows(diff_rows(empty_df, empty_df), [])
    assert_rows(diff_rows(df, empty_df), [("1/1/2024", 1, 0, 2)])


@pytest.mark.parametrize("day", ["date", "curr_date"])
@pytest.mark.parametrize(("changed_days", "expected_scans"), [(0, 1), (2, 2), (10, 3)])
def test_diff_uses_fewer_scans_when_fewer_dates_change(
    spark, day, changed_days, expected_scans
):
    scans = [spark.sparkContext.accumulator(0) for _ in range(2)]
    versions = (
        spark.range(num_rows).selectExpr(f"id % 10 AS {day}", "id AS value")
        for num_rows in (100, 100 + changed_days)
    )
    changes_df = diff_rows(*map(counted, versions, scans))
    assert_rows(changes_df, [(i, 100 + i, 1, 0) for i in range(changed_days)])
    assert [counter.value for counter in scans] == [expected_scans] * 2


def test_compare_versions_counts_nulls_and_duplicates_without_extra_scan(
    spark, tmp_path, monkeypatch
):
    def make_bar(day, close):
        return None, day, None, None, None, close, None

    day = date(2024, 1, 2)
    unchanged_rows = [make_bar(date(2024, 1, 1), 1)] * 20 + [
        make_bar(day, float("nan"))
    ]
    versions = {
        "earlier": [
            *unchanged_rows,
            make_bar(None, None),
            make_bar(day, 2),
            make_bar(day, 2),
            make_bar(day, 0.1 + 0.2),
        ],
        "current": [*unchanged_rows, *[make_bar(None, None)] * 4, make_bar(day, 0.3)],
    }
    for name, rows in versions.items():
        DIGITAL_PRICES.publish(
            create_df(spark, DIGITAL_PRICES.columns, rows), f"{tmp_path}/{name}"
        )
    scans = {
        f"{tmp_path}/{name}/digital_prices": spark.sparkContext.accumulator(0)
        for name in versions
    }
    original_read = StoredTable.read

    def read_and_count(table):
        return (
            counted(original_read(table), scans[table.path])
            if table.path in scans
            else original_read(table)
        )

    monkeypatch.setattr(StoredTable, "read", read_and_count)
    totals_df = compare_versions(
        spark, f"{tmp_path}/earlier", f"{tmp_path}/current", f"{tmp_path}/out"
    )
    counts_by_dataset = {dataset: counts for dataset, *counts in totals_df.collect()}
    assert counts_by_dataset.pop("digital_prices") == [25, 26, 3, 2]
    assert list(counts_by_dataset.values()) == [[0, 0, 0, 0]] * 8
    changes_df = spark.read.parquet(f"{tmp_path}/out/digital_prices_changes")
    assert_rows(changes_df, [(*make_bar(None, None), 3, 0), (*make_bar(day, 2), 0, 2)])
    assert [counter.value for counter in scans.values()] == [2, 2]


def test_collected_bucket_count_is_bounded_regardless_of_date_cardinality(spark):
    earlier_df, current_df = (
        spark.range(num_rows).selectExpr("string(id) AS date")
        for num_rows in (50_000, 50_001)
    )
    date_buckets = compare_date_buckets(earlier_df, current_df)
    assert len(date_buckets) <= 1 << 14
    assert_rows(
        diff_rows(earlier_df, current_df, dates=date_buckets), [("50000", 1, 0)]
    )
