"""Published dataset definitions: name, declared schema and the geographic roles used by mapping tools."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chokepoint.session import run_concurrently
from chokepoint.sources.stored import StoredTable, resolve_output_dir

# Column metadata key for the geographic role, followed by its supported values.
GEO_ROLE = "geo_role"
COUNTRY = "country"
STATE = "state"
LATITUDE = "latitude"
LONGITUDE = "longitude"


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame's columns or types differ from its dataset's declared schema."""


@dataclass(frozen=True)
class Dataset:
    """A dataset consumed by dashboards. `columns` is a DDL schema; `roles` maps columns to geographic roles."""

    name: str
    columns: str
    roles: Mapping[str, str] = field(default_factory=dict)

    def schema(self) -> StructType:
        """Return the declared schema, with geographic roles attached as column metadata."""
        schema = StructType.fromDDL(self.columns)
        for column, role in self.roles.items():
            schema[column].metadata = {GEO_ROLE: role}
        return schema

    def check(self, df: DataFrame) -> None:
        """Raise `SchemaMismatchError` unless `df` has exactly the declared columns and types, in any order."""
        expected = {
            (column.name, column.dataType.simpleString()) for column in self.schema()
        }
        if sorted(expected) != sorted(df.dtypes):
            missing = sorted(expected - set(df.dtypes))
            extra = sorted(set(df.dtypes) - expected)
            raise SchemaMismatchError(
                f"{self.name} lacks {missing} and should not have {extra}"
            )

    def table(self, spark: SparkSession, output_dir: str) -> StoredTable:
        """Return the table that stores this dataset under `output_dir`."""
        return StoredTable(spark, f"{output_dir}/{self.name}", self.schema())

    def publish(self, df: DataFrame, output_dir: str | None = None) -> DataFrame:
        """Validate the schema of `df`, overwrite the stored table, and return the table read back from storage."""
        self.check(df)
        table = self.table(
            df.sparkSession, resolve_output_dir(df.sparkSession, output_dir)
        )
        table.replace(df)
        return table.read()

    def publish_view(self, df: DataFrame) -> DataFrame:
        """Validate the schema of `df` and register it as a temporary view, which is evaluated on every read.

        Spark caches the view's file listing; run `REFRESH TABLE` to pick up new files.
        """
        self.check(df)
        view_df = df.to(self.schema())
        view_df.createOrReplaceTempView(self.name)
        return view_df


def publish_concurrently(
    results: Sequence[tuple[Dataset, DataFrame]], output_dir: str | None
) -> dict[str, DataFrame]:
    """Publish several datasets to one directory concurrently and return the stored tables by dataset name."""
    spark = results[0][1].sparkSession
    target_dir = resolve_output_dir(spark, output_dir)
    return run_concurrently(
        spark,
        {
            dataset.name: partial(dataset.publish, df, target_dir)
            for dataset, df in results
        },
    )
