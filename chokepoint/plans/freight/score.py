"""Shipping risk score: a commodity is at risk when the freight indices it is exposed to are rising."""

from collections.abc import Sequence
from datetime import date, timedelta
from operator import le, lt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    expr,
    greatest,
    lit,
    min_by,
    try_divide,
    unix_date,
    when,
)

from chokepoint.functions.names import apply_aliases
from chokepoint.functions.numbers import clamp, percent_change
from chokepoint.operators.cleaning import with_non_null_column, union_feeds
from chokepoint.operators.lookups import get_map_entries
from chokepoint.operators.scoring import (
    GREEN,
    RED,
    RED_NODE,
    YELLOW,
    Bands,
    assign_band,
    weighted_exposure,
)
from chokepoint.operators.series import compare_windows
from chokepoint.plans.freight.quotes import (
    CONTAINER,
    DRY_BULK,
    TANKER_NAMES,
    get_index_values,
)
from chokepoint.settings import AS_OF
from chokepoint.sources.datasets import Dataset
from chokepoint.sources.raw import read_tables

WINDOW_DAYS = 7

_AGGREGATES = ("sum", "count", "min", "max")

# Exposure weight map name -> the freight index its weights apply to.
WEIGHTED_INDICES = {
    "weight_dirty": TANKER_NAMES["dirty"],
    "weight_clean": TANKER_NAMES["clean"],
    "weight_dry": DRY_BULK,
    "weight_container": CONTAINER,
}

SHIPPING_BANDS = Bands(
    [(RED_NODE, lt, -20), (RED, lt, -8), (YELLOW, le, 0)], otherwise=GREEN
)

SHIPPING_SCORE = Dataset(
    "shipping_score",
    """commodity_name string, last_7_avg_score double, prior_7_avg_score double, score_change double,
    percent_change double, status_color string""",
)


def score_shipping(
    freight_quotes: DataFrame,
    code_maps: DataFrame,
    as_of: date = AS_OF,
    bounded: bool = False,
) -> DataFrame:
    """Compute the shipping score in one scan of the raw quotes. If `bounded`, ignore quotes dated after `as_of`."""
    row_stats = {
        "day_count": lit(1),
        **dict.fromkeys(["day_sum", "day_min", "day_max"], col("index_value")),
    }
    return score_daily_quotes(
        _filter_weighted_index_quotes(freight_quotes).withColumns(row_stats),
        code_maps,
        as_of,
        bounded,
    )


def aggregate_daily_quotes(
    freight_quotes: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the sum, count, min and max of quotes, grouped by weighted index, date and `extra_keys`."""
    return (
        _filter_weighted_index_quotes(freight_quotes, extra_keys)
        .groupBy(*extra_keys, "index_name", "date")
        .agg(*_daily_agg_exprs())
    )


def score_daily_quotes(
    days: DataFrame, code_maps: DataFrame, as_of: date = AS_OF, bounded: bool = False
) -> DataFrame:
    """Score each weighted commodity by its negated freight momentum, so rising freight rates lower the score."""

    def window_mean(in_window: Column) -> Column:
        day_sum, day_count, day_min, day_max = (
            when(in_window, col(f"day_{agg}")) for agg in _AGGREGATES
        )
        return _clamp_mean(
            F.sum(day_sum) / F.sum(day_count), F.min(day_min), F.max(day_max)
        )

    min_max_exprs = [
        F.min("day_min").alias("lowest"),
        F.max("day_max").alias("highest"),
    ]
    index_stats = compare_windows(
        days,
        ["index_name"],
        "date",
        as_of,
        WINDOW_DAYS,
        {"mean": window_mean},
        min_max_exprs,
        bounded,
    )
    return _score_indices(index_stats, code_maps, ["commodity_name"]).selectExpr(
        "commodity_name",
        "1 + percent_change / 100 AS last_7_avg_score",
        "1D AS prior_7_avg_score",
        "percent_change AS score_change",
        "percent_change",
        "status_color",
    )


def backtest_shipping_score(
    freight_quotes: DataFrame, code_maps: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute the score for each `as_of` date in a range, using only quotes dated on or before it.

    Quotes are aggregated once per index and day. Quotes that predate every window affect only the min and max,
    so they are bucketed under a single date.
    """
    history_bucket_date = start_date - timedelta(2 * WINDOW_DAYS + 1)
    bucket_date = when(
        col("date") <= end_date, greatest("date", lit(history_bucket_date))
    )
    quotes = with_non_null_column(
        _filter_weighted_index_quotes(freight_quotes), "as_of", bucket_date
    )
    date_spine = (
        freight_quotes.sparkSession.range(
            (end_date - start_date).days + 1, numPartitions=1
        )
        .select(date_add(lit(start_date), col("id").cast("int")).alias("as_of"))
        .withColumn("index_name", explode(lit(list(WEIGHTED_INDICES.values()))))
    )
    daily_stats = (
        union_feeds(quotes, date_spine)
        .groupBy("index_name", "as_of")
        .agg(*_daily_agg_exprs())
    )
    cumulative_window = Window.partitionBy("index_name").orderBy(unix_date("as_of"))

    def rolling_mean(start: int, end: int) -> Column:
        window = cumulative_window.rangeBetween(start, end)
        mean = try_divide(
            F.sum("day_sum").over(window), F.sum("day_count").over(window)
        )
        return _clamp_mean(
            mean, F.min("day_min").over(window), F.max("day_max").over(window)
        )

    index_stats = daily_stats.select(
        "index_name",
        "as_of",
        rolling_mean(-WINDOW_DAYS, 0).alias("last_mean"),
        rolling_mean(-2 * WINDOW_DAYS, -WINDOW_DAYS - 1).alias("prior_mean"),
        F.min("day_min").over(cumulative_window).alias("lowest"),
        F.max("day_max").over(cumulative_window).alias("highest"),
    )
    return _score_indices(
        index_stats.filter(col("as_of") >= start_date),
        code_maps,
        ["as_of", "commodity_name"],
    )


def shipping_score(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Score and band each commodity by the weekly momentum of the freight indices it is exposed to."""
    scores = score_shipping(
        *read_tables(spark, input_dir, "freight_quotes", "code_maps"), as_of
    )
    return SHIPPING_SCORE.publish(scores, output_dir)


def shipping_score_backtest(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF, days: int = 365
) -> DataFrame:
    """Backtest the shipping score over the last `days` days to evaluate its band thresholds."""
    tables = read_tables(spark, input_dir, "freight_quotes", "code_maps")
    return backtest_shipping_score(*tables, as_of - timedelta(days - 1), as_of)


def _filter_weighted_index_quotes(
    freight_quotes: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    return get_index_values(freight_quotes, extra_cols).filter(
        col("index_name").isin(*WEIGHTED_INDICES.values())
    )


def _daily_agg_exprs() -> list[Column]:
    return [expr(f"{agg}(index_value) AS day_{agg}") for agg in _AGGREGATES]


def _clamp_mean(mean: Column, min_value: Column, max_value: Column) -> Column:
    """Clamp a mean to the range of its inputs, so floating-point error cannot give a flat week nonzero momentum."""
    return clamp(mean, min_value, max_value)


def _score_indices(
    index_stats: DataFrame, code_maps: DataFrame, keys: list[str]
) -> DataFrame:
    """Compute and band the weighted momentum from each index's last and prior means, min and max.

    Min-max normalization is linear, so it is applied to the means instead of to every quote.
    """
    last_normalized, prior_normalized = (
        try_divide(col(mean_col) - col("lowest"), col("highest") - col("lowest"))
        for mean_col in ("last_mean", "prior_mean")
    )
    signals = index_stats.withColumn(
        "momentum", percent_change(last_normalized, prior_normalized)
    )
    weights = (
        get_map_entries(code_maps, *WEIGHTED_INDICES)
        .withColumn("index_name", apply_aliases(col("map_name"), WEIGHTED_INDICES))
        .groupBy("index_name", col("code").alias("commodity_name"))
        .agg(min_by("weight", "entry_id").alias("weight"))
    )
    exposure = weighted_exposure(
        signals, weights, "index_name", keys, "momentum", "exposure"
    )
    # Subtract from zero instead of negating to avoid producing -0.0.
    scores = exposure.select(*keys, (0.0 - col("exposure")).alias("percent_change"))
    return assign_band(scores, col("percent_change"), SHIPPING_BANDS)
