"""Tests for stored tables, dataset publishing, CSV uploads and the shared checkpoint directory."""

import csv
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from chokepoint.functions.numbers import sum_columns
from chokepoint.plans.dimensions.uploads import (
    BILLING,
    CROSSWALK_SHEET,
    LAYOUTS,
    PEOPLE,
    load_upload,
)
from chokepoint.session import (
    CHECKPOINT_SETTING,
    releasing_stages,
    run_concurrently,
    get_checkpoint_dir,
    stage,
)
from chokepoint.sources import files, stored
from chokepoint.sources.datasets import COUNTRY, GEO_ROLE, Dataset, SchemaMismatchError
from chokepoint.sources.files import escape_glob
from chokepoint.sources.stored import StoredTable
from tests.support import assert_rows, create_df

COUNTS_SCHEMA = "day date, n bigint"
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)
PLACES_DATASET = Dataset("places", "place string, n bigint", roles={"place": COUNTRY})


@pytest.fixture
def folder(tmp_path):
    """Return an output directory containing characters that are special in paths and globs."""
    return str(tmp_path / "out [1] é")


@pytest.fixture
def by_day(spark, folder):
    return StoredTable.declare(spark, folder, "counts", COUNTS_SCHEMA, "day")


def add_up(rows):
    return rows.groupBy("day").agg(*sum_columns("n"))


def test_publish_overwrites_table_and_preserves_role_metadata(spark, folder):
    PLACES_DATASET.publish(
        create_df(spark, PLACES_DATASET.columns, [("old", 1)]), folder
    )
    PLACES_DATASET.publish(
        create_df(spark, "n bigint, place string", [(2, "new")]), folder
    )
    parquet_df = spark.read.parquet(escape_glob(f"{folder}/places"))
    for df in (parquet_df, StoredTable.open(spark, folder, "places").read()):
        assert_rows(df, [("new", 2)])
        assert df.schema["place"].metadata == {GEO_ROLE: COUNTRY}


def test_failed_write_preserves_existing_table(spark, folder):
    PLACES_DATASET.publish(
        create_df(spark, PLACES_DATASET.columns, [("old", 1)]), folder
    )
    failing_df = spark.range(4, numPartitions=4).selectExpr(
        "if(id = 3, raise_error('lost'), 'new') AS place", "id AS n"
    )
    with pytest.raises(PySparkException, match="lost"):
        PLACES_DATASET.publish(failing_df, folder)
    assert_rows(spark.read.parquet(escape_glob(f"{folder}/places")), [("old", 1)])
    assert_rows(
        PLACES_DATASET.publish(
            create_df(spark, PLACES_DATASET.columns, [("next", 2)]), folder
        ),
        [("next", 2)],
    )


@pytest.mark.parametrize("write", ["append", "merge"])
def test_retry_recovers_write_interrupted_at_any_rename(
    spark, by_day, monkeypatch, write
):
    df, allowed_moves = create_df(spark, COUNTS_SCHEMA, [(MONDAY, 1), (TUESDAY, 1)]), []
    write_batch = (
        partial(by_day.append, df)
        if write == "append"
        else partial(by_day.merge, df, add_up)
    )

    def move_or_fail(*args):
        allowed_moves.pop()
        files.move(*args)

    write_batch("first")
    num_renames = 3 if write == "append" else 5
    for fail_after in range(num_renames):
        allowed_moves += range(fail_after)
        with monkeypatch.context() as patch, pytest.raises(IndexError):
            patch.setattr(stored, "move", move_or_fail)
            write_batch(f"stopped-{fail_after}")
        write_batch(f"stopped-{fail_after}")
    assert_rows(
        add_up(by_day.read()), [(MONDAY, 1 + num_renames), (TUESDAY, 1 + num_renames)]
    )


def test_merge_file_listing_cost_does_not_grow_with_write_history(
    spark, by_day, monkeypatch
):
    df = create_df(spark, COUNTS_SCHEMA, [(MONDAY, 1)])
    listing_costs = []

    def find_and_count(*args):
        paths = files.find(*args)
        listing_costs[-1] += 1 + len(paths)
        return paths

    by_day.merge(df, add_up, "first")
    monkeypatch.setattr(stored, "find", find_and_count)
    for past_writes in (10, 2000):
        for i in range(past_writes):
            Path(by_day.history, f"done/past-{i}/replaced/day={MONDAY}").mkdir(
                parents=True, exist_ok=True
            )
        listing_costs.append(0)
        by_day.merge(df, add_up, f"after-{past_writes}")
    assert listing_costs[0] == listing_costs[1]


@pytest.mark.parametrize(
    "columns",
    ["place string", "place string, n int", "place string, n bigint, more int"],
)
def test_publish_rejects_schema_mismatch(spark, folder, columns):
    with pytest.raises(SchemaMismatchError):
        PLACES_DATASET.publish(create_df(spark, columns, []), folder)


def test_append_is_idempotent_per_label(spark, by_day):
    df = create_df(spark, COUNTS_SCHEMA, [(MONDAY, 1), (MONDAY, 1)])
    assert_rows(by_day.read(), [])
    for label in ("first", "first", "second"):
        by_day.append(df, label)
    assert_rows(by_day.read(), [(MONDAY, 1)] * 4)
    with pytest.raises(ValueError, match="label"):
        by_day.append(df, "../elsewhere")


def test_merge_rewrites_only_affected_partitions(spark, by_day, folder):
    by_day.merge(
        create_df(spark, COUNTS_SCHEMA, [(MONDAY, 1), (TUESDAY, 2), (None, 3)]),
        add_up,
        "first",
    )
    for _ in range(2):
        merged_df = by_day.merge(
            create_df(spark, COUNTS_SCHEMA, [(TUESDAY, 10), (None, 10)]),
            add_up,
            "second",
        )
        assert_rows(merged_df, [(TUESDAY, 12), (None, 13)])
    by_day.merge(create_df(spark, COUNTS_SCHEMA, []), add_up, "nothing")
    assert_rows(by_day.read(), [(MONDAY, 1), (TUESDAY, 12), (None, 13)])
    assert_rows(by_day.read([MONDAY]), [(MONDAY, 1)])
    (superseded_path,) = by_day.superseded()
    assert_rows(
        spark.read.parquet(escape_glob(superseded_path)), [(2, TUESDAY), (3, None)]
    )
    assert_rows(
        spark.read.parquet(escape_glob(by_day.path)),
        [(1, MONDAY), (12, TUESDAY), (13, None)],
    )
    assert_rows(
        StoredTable.open(spark, folder, "counts").read().agg(F.sum("n")), [(26,)]
    )


def test_replace_partitions_can_clear_a_partition(spark, by_day, folder):
    by_day.append(
        create_df(spark, COUNTS_SCHEMA, [(MONDAY, 1), (TUESDAY, 2), (None, 3)]), "first"
    )
    by_day.replace_partitions(
        create_df(spark, COUNTS_SCHEMA, [(TUESDAY, 9)]),
        "second",
        also=[MONDAY, TUESDAY],
    )
    assert_rows(by_day.read(), [(TUESDAY, 9), (None, 3)])
    by_day.replace_partitions(create_df(spark, COUNTS_SCHEMA, []), "third", also=[None])
    assert_rows(StoredTable.open(spark, folder, "counts").read(), [(9, TUESDAY)])


def test_in_place_compaction_preserves_committed_labels(spark, by_day):
    df = create_df(spark, COUNTS_SCHEMA, [(MONDAY, 1)])
    by_day.append(df, "first")
    by_day.append(df, "second")
    by_day.replace(by_day.read())
    by_day.append(df, "second")
    assert_rows(by_day.read(), [(MONDAY, 1)] * 2)
    assert len(by_day.read().inputFiles()) == 1


def write_csv(path, records, ending="\r\n"):
    header = [f"Any header {n} " for n in range(len(records[0]))]
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=ending).writerows([header, *records])
    return str(path)


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_upload_preserves_text_and_normalizes_line_terminator_to_lf(
    spark, tmp_path, ending
):
    texts = [
        " padded ",
        'say "hi", twice',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "back\\slash\\",
        "#1 açaí 小麦",
        "NA",
        "null",
    ]
    path = write_csv(
        tmp_path / "sheet.csv",
        [[text, "", "x", "071310", "", "", "", text] for text in texts],
        ending,
    )
    normalized_texts = [text.replace(ending, "\n") for text in texts]
    expected = [
        (text, None, "x", 71310, None, None, None, text) for text in normalized_texts
    ]
    assert_rows(load_upload(spark, path, CROSSWALK_SHEET), expected)


@pytest.mark.parametrize("layout", LAYOUTS.values(), ids=LAYOUTS)
def test_every_layout_casts_fields_and_keeps_unparseable_rows(spark, tmp_path, layout):
    samples = {
        "string": ("text", "text"),
        "bigint": ("007", 7),
        "decimal(18,4)": ("12.5", Decimal("12.5")),
        "date": ("2024-03-05" if layout is PEOPLE else "3/5/2024", date(2024, 3, 5)),
    }
    dtypes = [field.dataType.simpleString() for field in layout.dataset.schema()]
    raw_row, typed_row = zip(*(samples[dtype] for dtype in dtypes))
    loaded_df = load_upload(
        spark, write_csv(tmp_path / "sheet.csv", [raw_row, ["?"] * len(dtypes)]), layout
    )
    assert_rows(
        loaded_df,
        [typed_row, tuple("?" if dtype == "string" else None for dtype in dtypes)],
    )
    roles = {
        field.name: field.metadata[GEO_ROLE]
        for field in loaded_df.schema
        if field.metadata
    }
    assert roles == layout.dataset.roles


def test_strict_upload_raises_on_unparseable_field(spark, tmp_path):
    with pytest.raises(PySparkException, match="unreadable date"):
        load_upload(
            spark, write_csv(tmp_path / "sheet.csv", [["?"] * 11]), BILLING, strict=True
        )


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={CHECKPOINT_SETTING: "hdfs:///shared"}, sparkContext=context
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_releasing_stages_deletes_only_tables_staged_in_its_scope(spark):
    def create_staged_file():
        return Path(urlparse(stage(spark.range(1)).inputFiles()[0]).path)

    existing_file = create_staged_file()
    with releasing_stages(spark), ThreadPoolExecutor(1) as unrelated_pool:
        scoped_files = [
            create_staged_file(),
            *run_concurrently(spark, {"beside": create_staged_file}).values(),
        ]
        unrelated_file = unrelated_pool.submit(create_staged_file).result()
    assert (
        existing_file.exists()
        and unrelated_file.exists()
        and not any(file.exists() for file in scoped_files)
    )


def test_run_concurrently_runs_remaining_tasks_after_failure(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark,
            {"bad": lambda: 1 / 0, "good": lambda: completed.append(True)},
            width=1,
        )
    assert completed
