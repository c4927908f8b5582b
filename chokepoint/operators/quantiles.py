"""Exact median computation that avoids collecting all of a group's values in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, least, lit, ln, signum, when

from chokepoint.functions.numbers import clamp, sum_columns
from chokepoint.operators.joins import attach
from chokepoint.session import checkpoint, stage
from chokepoint.settings import TASK_ROWS

# Buckets per log unit for each pass. In the final pass, a bucket spans only a few thousand doubles.
_RESOLUTIONS = (2**4, 2**14, 2**24, 2**34, 2**44)

# Upper bound on abs(ln(x)) for any positive finite double.
_LOG_RANGE = 750.0


def exact_median(
    df: DataFrame, keys: Sequence[str], value: str, task_rows: int = TASK_ROWS
) -> DataFrame:
    """Return each group's count (`values`) and `median`, averaging the two middle values for an even count.

    A histogram locates each group's median buckets. Clamping values to those buckets preserves the median and
    collapses all other values into a count at each bound. The result is staged and refined with a histogram about
    1,000 times finer until at most `task_rows` candidate values remain. As a result, `df` is scanned twice.
    Null and NaN values are ignored.
    """
    value_col = col("_value")
    counts_df = df.select(
        *keys, col(value).alias("_value"), lit(1).alias("_copies")
    ).dropna(subset="_value")
    for resolution in _RESOLUTIONS:
        bounds_df = checkpoint(
            _find_median_buckets(
                counts_df, keys, floor(_log_scale(value_col) * resolution)
            )
        )
        clamped = clamp(value_col, col("_low"), col("_high")).alias("_value")
        counts_df = (
            attach(counts_df, bounds_df, keys)
            .groupBy(*keys, clamped)
            .agg(*sum_columns("_copies"))
        )
        if bounds_df.filter(col("_in_question") > task_rows).isEmpty():
            break
        counts_df = stage(counts_df)
    return _find_median_buckets(counts_df, keys, value_col).selectExpr(
        *keys, "values", "_low / 2 + _high / 2 AS median"
    )


def _find_median_buckets(
    counts_df: DataFrame, keys: Sequence[str], bucket: Column
) -> DataFrame:
    """Return the `_low` and `_high` bounds of the buckets containing each group's lower and upper middle values."""
    histogram_df = counts_df.groupBy(*keys, bucket.alias("bucket")).agg(
        F.sum("_copies").alias("size"),
        count("*").alias("inside"),
        F.min("_value").alias("least"),
        F.max("_value").alias("greatest"),
    )
    running_window = Window.partitionBy(*keys).orderBy("bucket")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        histogram_df.withColumns(
            {
                "reached": F.sum("size").over(running_window),
                "values": F.sum("size").over(group_window),
            }
        )
        .filter("values BETWEEN 2 * (reached - size) AND 2 * reached")
        .groupBy(*keys, "values")
        .agg(
            F.min("least").alias("_low"),
            F.max("greatest").alias("_high"),
            expr("sum(if(least < greatest, inside, 0)) AS _in_question"),
        )
    )


def _log_scale(value: Column) -> Column:
    """Return a finite, non-decreasing signed log key with the same relative precision for small and large values."""
    magnitude = when(
        value != 0, least(ln(F.abs(value)), lit(_LOG_RANGE)) + _LOG_RANGE
    ).otherwise(0.0)
    return signum(value) * magnitude
