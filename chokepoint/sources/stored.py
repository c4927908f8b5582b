"""Result tables stored as plain Parquet directories, with idempotent and crash-safe writes.

Spark stages new rows next to the table, in `_history/<table>/pending`. Only a complete write is committed, by renaming
the whole table or one partition at a time. Replaced data is kept in `_history/<table>/done/<label>`, which also marks
the label as committed. If a job stops between two renames, the next write finishes that commit first.
Nothing is deleted, and each table supports only one writer at a time.
"""

import re
import uuid
from collections.abc import Callable, Iterable
from contextlib import suppress
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from chokepoint.session import new_scratch_path
from chokepoint.sources.files import escape_glob, exists, find, move, touch

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir`, or a new scratch path under the checkpoint directory if it is not set."""
    return output_dir or new_scratch_path(spark, "tables")


@dataclass(frozen=True)
class StoredTable:
    """A Parquet table at `path`, optionally partitioned by a single date or integer column."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: str | None = None

    @classmethod
    def declare(
        cls,
        spark: SparkSession,
        folder: str,
        name: str,
        columns: str,
        partition_by: str | None = None,
    ) -> "StoredTable":
        """Define the table `name` under `folder`, using `columns` as its DDL schema."""
        return cls(spark, f"{folder}/{name}", StructType.fromDDL(columns), partition_by)

    @classmethod
    def open(cls, spark: SparkSession, folder: str, name: str) -> "StoredTable":
        """Open an existing table, inferring the schema from its files. The partition column, if any, comes last."""
        path = f"{folder}/{name}"
        partition_dirs = find(spark, path, "*=*")
        if not any(
            find(spark, data_dir, "*.parquet") for data_dir in partition_dirs or [path]
        ):
            raise FileNotFoundError(f"no rows have been stored in {path}")
        partition_by = (
            _basename(partition_dirs[0]).partition("=")[0] if partition_dirs else None
        )
        return cls(
            spark, path, spark.read.parquet(escape_glob(path)).schema, partition_by
        )

    @property
    def history(self) -> str:
        """The directory containing the table's pending writes, replaced files and streaming checkpoint."""
        parent_dir, _, name = self.path.rpartition("/")
        return f"{parent_dir}/_history/{name}"

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the whole table or only the given partitions. A table that was never written reads as empty."""
        paths = (
            [self.path]
            if partitions is None
            else [self._leaf(self.path, value) for value in partitions]
        )
        paths = [escape_glob(path) for path in paths if exists(self.spark, path)]
        reader = self.spark.read.schema(self.schema)
        if paths and self.partition_by:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*paths).to(self.schema.toNullable())

    def partitions(self) -> set[str]:
        """Return the existing partition values as strings."""
        return {
            path.rpartition("=")[2]
            for path in find(self.spark, self.path, f"{self.partition_by}=*")
        }

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the whole table with `rows`."""
        self._write(
            rows,
            "table",
            f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}",
        )

    def append(self, rows: DataFrame, label: str) -> None:
        """Append `rows`, unless `label` has already been committed."""
        self._write(rows, "files", label)

    def append_distinct(self, rows: DataFrame, label: str) -> None:
        """Deduplicate `rows` and append those not already in the table, using null-safe equality."""
        if not self._holds(label):
            self.append(
                rows.select(self.schema.names)
                .distinct()
                .subtract(self.read(self._touched_by(rows))),
                label,
            )

    def replace_partitions(
        self, rows: DataFrame, label: str, also: Iterable = ()
    ) -> None:
        """Overwrite the partitions present in `rows` and truncate any others listed in `also`, once per label."""
        self._write(rows, "partitions" if self.partition_by else "table", label, also)

    def merge(
        self, rows: DataFrame, merge_fn: Callable[[DataFrame], DataFrame], label: str
    ) -> DataFrame:
        """Merge `rows` into the affected partitions, once per label, and return the contents of those partitions.

        `merge_fn` receives the union of those partitions' existing rows and the new ones, and returns the rows to write.
        """
        is_committed = self._holds(label)
        affected = self._touched_by(rows)
        if not is_committed:
            self.replace_partitions(
                merge_fn(
                    self.read(affected).unionByName(rows, allowMissingColumns=True)
                ),
                label,
            )
        return self.read(affected)

    def superseded(self) -> list[str]:
        """List the directories of replaced data and failed writes, for a retention job to delete."""
        return find(self.spark, self.history, "done/*/replaced") + find(
            self.spark, self.history, "failed/*"
        )

    def _touched_by(self, rows: DataFrame) -> list[str | None] | None:
        """Return the partition values in `rows`, or None (no pruning) if the table is unpartitioned or missing."""
        if not (self.partition_by and exists(self.spark, self.path)):
            return None
        return [
            value
            for (value,) in rows.select(col(self.partition_by).cast("string"))
            .distinct()
            .collect()
        ]

    def _leaf(self, folder: str, value: object) -> str:
        return f"{folder}/{self.partition_by}={_NULL_PARTITION if value is None else value}"

    def _holds(self, label: str) -> bool:
        """Commit or abort any interrupted writes, then return whether `label` has been committed."""
        for pending_dir in find(self.spark, self.history, "pending/*"):
            if exists(self.spark, f"{pending_dir}/_complete"):
                self._install(pending_dir)
            else:
                move(
                    self.spark,
                    pending_dir,
                    f"{self.history}/failed/{_basename(pending_dir)}",
                )
        return exists(self.spark, f"{self.history}/done/{label}")

    def _write(
        self,
        rows: DataFrame,
        unit: str,
        label: str,
        partitions_to_truncate: Iterable = (),
    ) -> None:
        """Stage and commit `rows`. `unit` sets the commit granularity: `table`, `partitions` or `files`."""
        if not re.fullmatch(r"[\w-]+", label):
            raise ValueError(
                f"a label takes letters, digits, '_' and '-' only: {label!r}"
            )
        if self._holds(label):
            return
        tmp_dir = f"{self.history}/pending/{unit}.{label}.{uuid.uuid4().hex[:8]}"
        rows = rows.to(self.schema.toNullable())
        if self.partition_by:
            # Rebalance to avoid small files while still splitting large partitions across tasks.
            rows.hint("rebalance", self.partition_by).write.partitionBy(
                self.partition_by
            ).parquet(f"{tmp_dir}/new")
        else:
            rows.write.parquet(f"{tmp_dir}/new")
        for value in partitions_to_truncate:
            touch(self.spark, f"{self._leaf(f'{tmp_dir}/new', value)}/_SUCCESS")
        touch(self.spark, f"{tmp_dir}/_complete")
        self._install(tmp_dir)

    def _install(self, pending_dir: str) -> None:
        """Commit a complete write by moving its remaining files into the table. Safe to interrupt and retry."""
        unit, label, _ = _basename(pending_dir).split(".")
        data_dir_glob = f"new/{self.partition_by}=*" if self.partition_by else "new"
        patterns = {
            "table": "new",
            "partitions": data_dir_glob,
            "files": f"{data_dir_glob}/*.parquet",
        }
        for source_path in find(self.spark, pending_dir, patterns[unit]):
            relative_path = source_path.rpartition(f"{_basename(pending_dir)}/new")[2]
            if exists(self.spark, self.path + relative_path):
                move(
                    self.spark,
                    self.path + relative_path,
                    f"{pending_dir}/replaced{relative_path}",
                )
            move(self.spark, source_path, self.path + relative_path)
        move(self.spark, pending_dir, f"{self.history}/done/{label}")


def register_views(spark: SparkSession, folder: str) -> list[str]:
    """Register each table in `folder` that has data files as a temporary view, and return the view names."""
    view_names = []
    for path in find(spark, folder, "[!_]*"):
        name = path.rpartition("/")[2]
        with suppress(FileNotFoundError):
            StoredTable.open(spark, folder, name).read().createOrReplaceTempView(name)
            view_names.append(name)
    return view_names


def _basename(path: str) -> str:
    return path.rpartition("/")[2]
