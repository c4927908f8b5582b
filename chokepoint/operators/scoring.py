"""Operators that compute scores from signals and map scores to statuses."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, isnan, lit, try_divide, when

from chokepoint.functions.numbers import clamp
from chokepoint.operators.joins import attach

GREEN = "Green"
YELLOW = "Yellow"
RED = "Red"
RED_NODE = "Red Node"
BEST_TO_WORST = (GREEN, YELLOW, RED, RED_NODE)


@dataclass(frozen=True)
class Bands:
    """Ordered (status, comparison, threshold) rules. The first matching rule determines a score's status."""

    rules: Sequence[tuple[str, Callable[[Column, float], Column], float]]
    otherwise: str
    on_null: str | None = None


def assign_band(
    df: DataFrame, score: Column, bands: Bands, output: str = "status_color"
) -> DataFrame:
    """Add a status column for `score`. NaN, which Spark sorts above every number, is treated as null."""
    status = when(score.isNull() | isnan(score), lit(bands.on_null))
    for name, compare, threshold in bands.rules:
        status = status.when(compare(score, threshold), name)
    return df.withColumn(output, status.otherwise(bands.otherwise))


def minmax_normalize(
    df: DataFrame, keys: Sequence[str], value: str, output: str
) -> DataFrame:
    """Add `output`, the value min-max scaled to [0, 1] within its group, or null if the group is constant."""
    bounds_df = df.groupBy(*keys).agg(
        F.min(value).alias("_low"), F.max(value).alias("_high")
    )
    scaled = try_divide(col(value) - col("_low"), col("_high") - col("_low"))
    return attach(df, bounds_df, keys).withColumn(output, scaled).drop("_low", "_high")


def weighted_exposure(
    signals_df: DataFrame,
    weights_df: DataFrame,
    join_key: str,
    keys: Sequence[str],
    value: str,
    output: str,
) -> DataFrame:
    """Join weights to signals on `join_key` and compute the weighted sum of `value`, grouped by `keys`.

    Every entity in `weights_df` gets a row. A missing signal or weight counts as 0.
    """
    contribution = coalesce(col(value) * col("weight"), lit(0.0))
    return (
        weights_df.join(signals_df, join_key, "left")
        .groupBy(*keys)
        .agg(F.sum(contribution).alias(output))
    )


def adjust_for_coverage(
    df: DataFrame,
    keys: Sequence[str],
    change: str,
    coverage_change: str,
    limit: float = 100.0,
) -> DataFrame:
    """Adjust `change` to remove the effect of unusually high or low reporting coverage.

    Adds `mean_coverage_change` (the series mean, or 0 if null), `adjusted`, and `clamped` (within +/- `limit`).
    """
    mean_coverage_change = coalesce(
        avg(coverage_change).over(Window.partitionBy(*keys)), lit(0.0)
    )
    return (
        df.withColumn("mean_coverage_change", mean_coverage_change)
        .withColumn(
            "adjusted",
            col(change) - (col(coverage_change) - col("mean_coverage_change")),
        )
        .withColumn("clamped", clamp(col("adjusted"), -limit, limit))
    )
