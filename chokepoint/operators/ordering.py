"""Row ordering operators that avoid processing a large series, or the whole table, in a single task.

Both operators range-partition the rows, process each partition independently, and correct the results across
partition boundaries using one summary row per partition. The partitions are staged so that recomputation
after an executor loss cannot change their boundaries.
"""

from collections.abc import Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    count,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)

from chokepoint.functions.numbers import array_literal
from chokepoint.operators.cleaning import union_feeds
from chokepoint.operators.joins import attach, broadcast_if_small
from chokepoint.session import stage
from chokepoint.settings import TASK_ROWS

SLICE = "_slice"

# Expected number of sampled rows for a series whose size is exactly at the skew threshold.
_SAMPLE_HITS = 100

# monotonically_increasing_id stores the row offset in this many low bits and the partition ID in the upper bits.
_ROW_OFFSET_BITS = 33


def assign_ids(
    df: DataFrame, output: str, order: Sequence[Column] = (), start: int = 1
) -> DataFrame:
    """Assign consecutive IDs from `start`, sorted by `order` if given, else in current row order without a shuffle."""
    if order:
        df = _range_partition(df, order).sortWithinPartitions(*order)
    indexed_df = stage(df.withColumn(output, monotonically_increasing_id()))
    partition_id = shiftright(output, _ROW_OFFSET_BITS).cast("int")
    row_counts = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=start,
    )
    return indexed_df.withColumn(
        output,
        array_literal(offsets, "bigint")[partition_id]
        + col(output) % (1 << _ROW_OFFSET_BITS),
    )


def slice_long_series(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    probe: DataFrame | None = None,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Split series larger than about `task_rows` rows for `with_adjacent_rows` by adding a `SLICE` column.

    Returns `df` unchanged if no key is skewed. To make that check cheaper, pass the key columns of the source
    rows as `probe`. Series sizes are estimated from a sample, which affects only partitioning and never
    the result.
    """
    if _find_skewed_keys(
        df.select(*keys) if probe is None else probe, task_rows
    ).isEmpty():
        return df
    df = stage(df)
    skewed_keys_df = broadcast_if_small(
        stage(_find_skewed_keys(df.select(*keys), task_rows))
    )
    is_skewed = xxhash64(*keys) == col("_series")
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [asc_nulls_last(column) for column in (*keys, *order)]
    partitioned_df = _range_partition(
        df.join(skewed_keys_df, is_skewed, "left_semi"), sort_cols, num_partitions
    )
    sliced_df = stage(partitioned_df.withColumn(SLICE, spark_partition_id()))
    return union_feeds(df.join(skewed_keys_df, is_skewed, "left_anti"), sliced_df)


def with_adjacent_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    has_nulls: bool = True,
) -> DataFrame:
    """Add the row number per series (`position`) and the lag (`before`) and lead (`after`) of `columns` as structs.

    Series are sorted ascending with nulls last. After `slice_long_series`, the window over a skewed series
    is evaluated one slice at a time. If the `order` columns are never null, set `has_nulls=False` so that Spark
    can reuse the nulls-first sort of an upstream aggregation.
    """
    is_sliced = SLICE in df.columns
    partition_cols = [*keys, SLICE] if is_sliced else list(keys)
    row = struct(*columns)
    row_window = Window.partitionBy(*partition_cols).orderBy(
        *map(asc_nulls_last if has_nulls else asc, order)
    )
    windowed_df = df.withColumns(
        {
            "position": row_number().over(row_window).cast("bigint"),
            "before": lag(row).over(row_window),
            "after": lead(row).over(row_window),
        }
    )
    if not is_sliced:
        return windowed_df

    sort_key = struct(
        *(field for column in order for field in (isnull(column), col(column)))
    )
    slice_stats_df = (
        df.filter(col(SLICE).isNotNull())
        .groupBy(*partition_cols)
        .agg(
            count("*").alias("_rows"),
            min_by(row, sort_key).alias("_first"),
            max_by(row, sort_key).alias("_last"),
        )
    )
    slice_window = Window.partitionBy(*keys).orderBy(SLICE)
    boundaries_df = slice_stats_df.select(
        *partition_cols,
        (F.sum("_rows").over(slice_window) - col("_rows")).alias("_skipped"),
        lag("_last").over(slice_window).alias("_before"),
        lead("_first").over(slice_window).alias("_after"),
    )
    corrected_cols = {
        "position": col("position") + coalesce("_skipped", lit(0)),
        "before": coalesce("before", "_before"),
        "after": coalesce("after", "_after"),
    }
    return (
        attach(windowed_df, boundaries_df, partition_cols)
        .withColumns(corrected_cols)
        .drop("_skipped", "_before", "_after")
    )


def with_preceding_values(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    num_rows: int,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Add `preceding`, the non-null values of up to `num_rows` previous rows, oldest first. Handles skewed series."""
    df = slice_long_series(df, keys, order, task_rows=task_rows)
    lag_cols = [value, *(f"_lag{offset}" for offset in range(1, num_rows + 1))]
    for source_col, lag_col in pairwise(lag_cols):
        df = with_adjacent_rows(df, keys, order, [source_col]).select(
            *df.columns, col("before")[source_col].alias(lag_col)
        )
    return df.withColumn("preceding", array_compact(array(lag_cols[:0:-1]))).drop(
        SLICE, *lag_cols[1:]
    )


def _find_skewed_keys(keys: DataFrame, task_rows: int) -> DataFrame:
    """Return the hashes of keys estimated, from a sample, to occur more than `task_rows` times."""
    fraction = min(1.0, _SAMPLE_HITS / task_rows)
    sample_counts_df = (
        keys.sample(fraction, seed=0)
        .groupBy(xxhash64(*keys.columns).alias("_series"))
        .count()
    )
    return sample_counts_df.filter(col("count") > task_rows * fraction).drop("count")


def _range_partition(
    df: DataFrame, order: Sequence[Column], num_partitions: int | None = None
) -> DataFrame:
    """Range-partition by `order`, distributing ties by source partition ID, which is stable across retries."""
    partition_args = [num_partitions] if num_partitions else []
    tagged_df = df.withColumn("_origin", spark_partition_id())
    return tagged_df.repartitionByRange(*partition_args, *order, col("_origin")).drop(
        "_origin"
    )
