"""DataFrame utilities shared by the operators. They make no assumptions about the caller's other columns."""

from collections.abc import Callable, Iterator, Sequence
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, explode, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chokepoint.llm.text import iter_slices
from chokepoint.session import stage

T = TypeVar("T")

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def add_arrow_columns(
    df: DataFrame,
    compute: Callable[..., Sequence],
    inputs: Sequence[str | Column],
    output_ddl: str,
) -> DataFrame:
    """Add the columns declared in `output_ddl` by calling `compute` with one Arrow array per input column.

    Only the input columns are sent to Python. Batches are split into small slices, sized by the first input.
    """
    schema = StructType.fromDDL(output_ddl)
    fields = list(to_arrow_schema(schema))

    @arrow_udf(schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in iter_slices(batch, batch.field(0)):
                columns = zip(compute(*rows.flatten()), fields, strict=True)
                yield pa.StructArray.from_arrays(
                    [pa.array(data, field.type) for data, field in columns],
                    fields=fields,
                )

    # Wrap the UDF in explode so it is evaluated only once, however many downstream filters use its output.
    result_col = unique_column_name(df)
    df = df.withColumn(result_col, explode(array(compute_udf(struct(*inputs)))))
    return df.withColumns({name: col(result_col)[name] for name in schema.names}).drop(
        result_col
    )


def join_annotations(
    df: DataFrame,
    annotations: DataFrame,
    key: Column,
    columns_fn: Callable[[Column], dict[str, Column]],
    how: str = "left",
) -> DataFrame:
    """Join on `key == annotations.key`, and add the columns that `columns_fn` derives from the annotation struct."""
    struct_col = unique_column_name(df)
    joined = df.join(
        annotations.select(struct("*").alias(struct_col)),
        key == col(struct_col)["key"],
        how,
    )
    return joined.withColumns(columns_fn(col(struct_col))).drop(struct_col)


def text_hash_key() -> Column:
    """Build a join key from `doc_id` and a text hash, so annotations never match a different text with the same ID."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("key")


def unique_column_name(df: DataFrame, name: str = "_found") -> str:
    """Return a column name that does not collide with any column of `df`, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def materialize_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Materialize `df` as a staging table in shared storage, and have Spark clean up its shuffle files.

    The table survives executor loss, so the shuffle files are no longer needed. If cleanup were left to the garbage
    collector, shuffle files from every step of an operator would accumulate on disk.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return stage(df, compression="zstd")
    finally:
        if previous_value != "true":
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join. Spark decides to broadcast based on file size, which underestimates repetitive data."""
    return df.hint("merge")


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., T], *args: object
) -> Callable[[], T]:
    """Broadcast `args` and return a getter that lazily evaluates `factory(*args)` once per worker."""
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file from the driver's disk or, if `path` has a URI scheme, from any filesystem Spark supports."""
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).first()["content"])
    with open(path, "rb") as file:
        return file.read()
