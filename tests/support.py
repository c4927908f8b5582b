"""Shared test helpers for building small raw tables and comparing results."""

import math
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chokepoint.sources.schemas import RAW_SCHEMAS

DEFAULT_LOADED_AT = datetime(2025, 1, 1)


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def create_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    schema = arrow_schema(ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    return spark.createDataFrame(table, ddl)


def create_raw_table(name: str, rows: Iterable[Mapping], **defaults) -> pa.Table:
    """Create a raw Arrow table. Columns missing from both a row and `defaults` are null, except `loaded_at`."""
    records = [{"loaded_at": DEFAULT_LOADED_AT, **defaults, **row} for row in rows]
    return pa.Table.from_pylist(records, arrow_schema(RAW_SCHEMAS[name]))


def create_raw_df(
    spark: SparkSession, name: str, rows: Iterable[Mapping], **defaults
) -> DataFrame:
    return spark.createDataFrame(
        create_raw_table(name, rows, **defaults), RAW_SCHEMAS[name]
    )


def make_code_map_rows(**maps: Mapping) -> list[dict]:
    """Build `code_maps` rows from named dicts that map codes to labels or weights."""
    entries = [
        (name, code, value)
        for name, mapping in maps.items()
        for code, value in mapping.items()
    ]
    return [
        {"entry_id": entry_id, "map_name": name, "code": code}
        | (
            {"label": value}
            if isinstance(value, str)
            else {"label": code, "weight": value}
        )
        for entry_id, (name, code, value) in enumerate(entries)
    ]


def code_maps(spark: SparkSession, **maps: Mapping) -> DataFrame:
    return create_raw_df(spark, "code_maps", make_code_map_rows(**maps))


def append_raw_file(data_dir: Path, name: str, rows: pa.Table) -> None:
    """Atomically add a Parquet file to a raw table, so a running stream never reads a partial file."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    target_path = table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    pq.write_table(rows, table_dir / "_landing")
    (table_dir / "_landing").rename(target_path)


def run_sql(data_dir: Path | str, sql: str) -> pa.Table:
    """Run a DuckDB query with the raw tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(
    actual: DataFrame | pa.Table | list[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates, allowing for floating-point summation error."""
    actual = sorted(
        actual if isinstance(actual, list) else collect_tuples(actual), key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert got == wanted or (
            len(got) == len(wanted) and all(map(_values_match, got, wanted))
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    actual: DataFrame | pa.Table, data_dir: Path | str, sql: str
) -> None:
    """Assert that column names, types and rows match the result of the reference SQL query."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected = run_sql(data_dir, sql)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows(actual, collect_tuples(expected))


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, int | float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return got == wanted


def _sort_key(row: tuple) -> list:
    """Build a null-safe sort key, rounding floats to float32 so summation error does not affect row order."""
    return [
        (
            value is None,
            float(np.float32(round(value, 7))) if type(value) is float else value,
        )
        for value in row
    ]
