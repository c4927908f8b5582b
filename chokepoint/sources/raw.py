"""Batch and streaming readers for the raw tables.

Each table is stored at `<input>/<name>.parquet`, as a single file or a directory of files. An input of the form
`catalog:<database>` refers to a database of file-based tables instead.
"""

from collections.abc import Callable
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, lit, xxhash64
from pyspark.sql.types import StructType

from chokepoint.settings import FILES_PER_BATCH
from chokepoint.sources.files import find, is_folder
from chokepoint.sources.schemas import RAW_SCHEMAS

_CATALOG_PREFIX = "catalog:"

# A callable that loads a raw table by name.
RawTables = Callable[[str], DataFrame]


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    if database := _parse_database_name(input_dir):
        return spark.table(f"{database}.{name}").to(
            StructType.fromDDL(RAW_SCHEMAS[name])
        )
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(f"{input_dir}/{name}.parquet")


def read_tables(spark: SparkSession, input_dir: str, *names: str) -> list[DataFrame]:
    """Read several raw tables and return them in the order given."""
    return [read_table(spark, input_dir, name) for name in names]


def stream_table(
    spark: SparkSession,
    input_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a raw table as a file stream with its declared schema."""
    # By default the file source ignores files over a week older than the newest one, which would skip backfills.
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    if database := _parse_database_name(input_dir):
        return reader.table(f"{database}.{name}").to(
            StructType.fromDDL(RAW_SCHEMAS[name])
        )
    path = f"{input_dir}/{name}.parquet"
    # The file source accepts a single file only through a glob pattern.
    source_path = path if is_folder(spark, path) else f"{input_dir}/{{{name}}}.parquet"
    return reader.schema(RAW_SCHEMAS[name]).parquet(source_path)


def filter_feeds(df: DataFrame, *feeds: str) -> DataFrame:
    """Filter a shared table to rows from the given upstream feeds."""
    return df.filter(col("feed").isin(*feeds))


def landed_since(cutoff: datetime) -> Column:
    """Return a predicate for rows loaded at or after wall-clock time `cutoff`, regardless of the session time zone."""
    return col("loaded_at") >= lit(cutoff.isoformat()).cast("timestamp_ntz")


def fingerprint_raw_tables(spark: SparkSession, input_dir: str) -> str:
    """Return a hash of file metadata that changes whenever a raw table file is added, removed or rewritten."""
    if database := _parse_database_name(input_dir):
        table_names = RAW_SCHEMAS.keys() & {
            table.name for table in spark.catalog.listTables(database)
        }
        paths = [
            unquote(uri)
            for name in table_names
            for uri in read_table(spark, input_dir, name).inputFiles()
        ]
    else:
        paths = [
            path
            for name in RAW_SCHEMAS
            for path in find(spark, input_dir, f"{name}.parquet")
        ]
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    return files_df.agg(
        F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
    ).first()[0]


def _parse_database_name(input_dir: str) -> str | None:
    return (
        input_dir.removeprefix(_CATALOG_PREFIX)
        if str(input_dir).startswith(_CATALOG_PREFIX)
        else None
    )
