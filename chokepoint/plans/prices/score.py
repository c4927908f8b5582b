"""Price risk scores: a commodity is at risk when its weekly close rises sharply."""

from collections.abc import Sequence
from operator import lt
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, when

from chokepoint.operators.cleaning import with_non_null_column, union_feeds
from chokepoint.operators.joins import (
    prepare_join_side,
    find_unreferenced_dimension_rows,
)
from chokepoint.operators.lookups import get_code_map, get_distinct_values
from chokepoint.operators.scoring import (
    GREEN,
    RED,
    RED_NODE,
    YELLOW,
    Bands,
    assign_band,
)
from chokepoint.operators.series import with_period_change, rank_periods, resample_ohlc
from chokepoint.plans.prices.bars import PRICE_COLUMNS, get_daily_bars
from chokepoint.session import checkpoint
from chokepoint.sources.datasets import Dataset
from chokepoint.sources.raw import read_table, read_tables

PRICE_BANDS = Bands(
    [(GREEN, lt, 0), (YELLOW, lt, 5), (RED, lt, 10)], otherwise=RED_NODE
)

# Commodities that appear on the dashboard even though no price series is mapped to them.
UNPRICED_COMMODITIES = ("Diesel",)

_WEEKLY_COLUMNS = """symbol string, date string, parsed_date date, open double, high double, low double,
    close double, commodity string, latest_week_rank bigint, week_over_week_percent_change double,
    week_over_week_difference double, score double"""

PRICE_SCORE = Dataset(
    "price_score",
    f"mapped_commodity_name string, {_WEEKLY_COLUMNS}, status_color string",
)
DIGITAL_PRICE_SCORE = Dataset("digital_price_score", _WEEKLY_COLUMNS)


def resample_weekly(
    bars: DataFrame,
    open_from: Literal["first", "last"] = "last",
    by: Sequence[str] = (),
) -> DataFrame:
    """Resample to one bar per series, week and `by` columns. Each keeps its last `day`, so it can be resampled again."""
    weekly_bars = resample_ohlc(
        bars,
        [*by, "symbol", "commodity"],
        "day",
        "week",
        open_from,
        [F.max("date").alias("date")],
    )
    return weekly_bars.withColumnRenamed("last_day", "day")


def score_weeks(weekly_bars: DataFrame) -> DataFrame:
    """Score weekly bars by the percent change in close from the previous observed week.

    A week with no comparable previous close scores 0. This includes all bars with a null symbol or
    commodity, since they may come from different series. `date` is the week's maximum raw date string.
    """
    series_keys = ["symbol", "commodity"]
    has_series_keys = col("symbol").isNotNull() & col("commodity").isNotNull()
    weekly_bars = weekly_bars.withColumn(
        "comparable", when(has_series_keys, col("close"))
    )
    weekly_bars = with_period_change(
        weekly_bars,
        series_keys,
        "week_start",
        "comparable",
        change="score",
        default=0.0,
    )
    return rank_periods(
        weekly_bars, series_keys, "week_start", "latest_week_rank"
    ).selectExpr(
        "symbol",
        "date",
        "day AS parsed_date",
        *PRICE_COLUMNS,
        "commodity",
        "latest_week_rank",
        "score AS week_over_week_percent_change",
        "if(previous IS NULL, 0, close - previous) AS week_over_week_difference",
        "score",
    )


def band_weekly_scores(
    weekly_bars: DataFrame,
    code_maps: DataFrame,
    unpriced: Sequence[str] = UNPRICED_COMMODITIES,
    bands: Bands = PRICE_BANDS,
) -> DataFrame:
    """Score and band weekly bars, joining them case-insensitively to dashboard names in the `price_name` code map.

    Names without prices get one placeholder row, so that the dashboard still lists them.
    """
    name_lookup = get_code_map(code_maps, "price_name").selectExpr(
        "code AS mapped_commodity_name", "lower(label) AS name"
    )
    scores = with_non_null_column(score_weeks(weekly_bars), "name", lower("commodity"))
    banded_scores = assign_band(
        scores.join(prepare_join_side(name_lookup), "name").drop("name"),
        col("score"),
        bands,
    )
    unmatched_names = find_unreferenced_dimension_rows(
        with_non_null_column(weekly_bars, "name", lower("commodity")),
        name_lookup,
        "name",
        "name",
    )
    return union_feeds(
        banded_scores,
        get_distinct_values(
            unmatched_names.drop("name"), "mapped_commodity_name", unpriced
        ),
    )


def score_prices(
    price_bars: DataFrame,
    code_maps: DataFrame,
    unpriced: Sequence[str] = UNPRICED_COMMODITIES,
    open_from: Literal["first", "last"] = "last",
    bands: Bands = PRICE_BANDS,
) -> DataFrame:
    """Compute the price score with a single scan of the raw bars."""
    weekly_bars = resample_weekly(
        get_daily_bars(price_bars, ["commodity"], dated=False), open_from
    )
    return band_weekly_scores(checkpoint(weekly_bars), code_maps, unpriced, bands)


def price_score(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    open_from: Literal["first", "last"] = "last",
) -> DataFrame:
    """Score and band every dashboard commodity by the week-over-week change in its close."""
    scores = score_prices(
        *read_tables(spark, input_dir, "price_bars", "code_maps"), open_from=open_from
    )
    return PRICE_SCORE.publish(scores, output_dir)


def digital_price_score(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each digital-metal series (metals used in electronics) by its weekly price change, without bands."""
    bars = get_daily_bars(
        read_table(spark, input_dir, "price_bars"), ["digital"], dated=False
    )
    return DIGITAL_PRICE_SCORE.publish(score_weeks(resample_weekly(bars)), output_dir)
