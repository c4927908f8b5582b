"""Shared fixtures for the Spark session and the raw table directories."""

import os
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from chokepoint.session import CHECKPOINT_SETTING, build_session
from chokepoint.sources.schemas import RAW_SCHEMAS
from tests.odd_tables import write_edge_case_tables
from tests.support import append_raw_file

NON_NULL_COLUMNS = ("feed", "loaded_at")

# Columns that `rough_dir` skews by assigning the same value to about a third of a table's rows.
HOT_KEYS = {
    "price_bars": ("symbol", "commodity"),
    "news_stories": ("commodity",),
    "customs_lines": ("customsitem_8_digits", "origin_country"),
    "trade_exports": ("reportercode", "cmdcode"),
    "supply_reports": (
        "commodity_code",
        "country_code",
        "attribute_id",
        "country_name",
        "ref_area",
        "symbol",
    ),
    "geo_events": ("subject",),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # The tests run thousands of tiny one-off jobs, so the JVM's optimising compiler, large memory
        # pages and retained execution history cost more than they save.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.buffer.pageSize": "1m",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get(CHECKPOINT_SETTING, None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture
def configured(spark):
    """Return a context manager that temporarily overrides Spark session settings."""

    @contextmanager
    def override_conf(overrides):
        original_conf = {key: spark.conf.get(key) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                spark.conf.set(key, value)

    return override_conf


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def tiny_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def empty_dir(tiny_dir, tmp_path_factory):
    """Return a directory with an empty copy of every raw table."""
    data_dir = tmp_path_factory.mktemp("empty")
    for name in RAW_SCHEMAS:
        append_raw_file(
            data_dir, name, pq.read_schema(f"{tiny_dir}/{name}.parquet").empty_table()
        )
    return str(data_dir)


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir, seed=1)
    return str(data_dir)


@pytest.fixture(scope="session")
def rough_dir(sample_dir, tmp_path_factory):
    """Return a directory of sample tables with injected skew, nulls and duplicates, each shuffled into three files."""
    data_dir = tmp_path_factory.mktemp("rough")
    rng = np.random.default_rng(7)
    for name in RAW_SCHEMAS:
        table = pq.read_table(f"{sample_dir}/{name}.parquet")
        row_indices = rng.permutation(len(table))
        if name != "code_maps":
            table = _inject_dirty_data(table, HOT_KEYS.get(name, ()), rng)
            row_indices = rng.permutation(
                np.concatenate([row_indices, row_indices[: len(row_indices) // 10]])
            )
        for file_indices in np.array_split(row_indices, 3):
            append_raw_file(data_dir, name, table.take(file_indices))
    return str(data_dir)


def _inject_dirty_data(table, hot_keys, rng):
    skew_mask = rng.random(len(table)) < 1 / 3
    columns = {}
    for name in table.column_names:
        column = table[name]
        if name in hot_keys:
            column = pc.if_else(skew_mask, column.drop_null()[0], column)
        if name not in NON_NULL_COLUMNS:
            column = pc.if_else(rng.random(len(table)) < 0.03, None, column)
        columns[name] = column
    return pa.table(columns)
