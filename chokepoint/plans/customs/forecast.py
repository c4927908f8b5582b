"""Seasonal baseline forecast for imports, so that normal seasonal lows are not treated as shortfalls."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    add_months,
    avg,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lit,
    map_from_entries,
    month,
    sequence,
    struct,
    try_divide,
    var_samp,
    when,
)

from chokepoint.operators.reshape import complete_grid
from chokepoint.operators.series import rank_periods
from chokepoint.plans.customs.lines import aggregate_monthly_quantities, year_and_month
from chokepoint.plans.customs.score import BASELINE_MONTHS
from chokepoint.session import checkpoint
from chokepoint.sources.raw import read_tables

# Default first forecast month. Only earlier months are used for training.
FORECAST_START = date(2025, 1, 1)


def fit_seasonality(history_df: DataFrame) -> DataFrame:
    """Estimate each commodity's recent `level` and `seasons`, a map of calendar month to relative seasonal effect.

    Effects are shrunk toward zero: each is scaled by the share of between-month variance that exceeds the
    year-to-year noise within months. With no evidence of seasonality, the forecast therefore equals the level.
    """
    ranked_df = rank_periods(history_df, ["commodity"], "report_date", "age")
    commodity_window = Window.partitionBy("commodity")
    # Detrend by the mean of each 12-month block so that a trend is not mistaken for seasonality.
    block_mean = avg("quantity").over(
        Window.partitionBy("commodity", ceil(col("age") / 12))
    )
    detrended_df = ranked_df.select(
        "commodity",
        month("report_date").alias("month"),
        (try_divide("quantity", block_mean) - 1).alias("departure"),
        avg(when(col("age") <= BASELINE_MONTHS, col("quantity")))
        .over(commodity_window)
        .alias("level"),
    )
    effects_df = detrended_df.groupBy("commodity", "level", "month").agg(
        avg("departure").alias("departure"),
        try_divide(var_samp("departure"), count("departure")).alias("noise"),
    )
    noise_ratio = try_divide(
        avg("noise").over(commodity_window),
        avg(col("departure") ** 2).over(commodity_window),
    )
    shrunk_effects_df = effects_df.withColumn(
        "departure", col("departure") * greatest(1 - noise_ratio, lit(0))
    )
    return shrunk_effects_df.groupBy("commodity", "level").agg(
        map_from_entries(collect_list(struct("month", "departure"))).alias("seasons")
    )


def forecast_imports(
    customs_lines_df: DataFrame,
    code_maps_df: DataFrame,
    start: date = FORECAST_START,
    months: int = 6,
) -> DataFrame:
    """Return each commodity's actual, flat-baseline and predicted quantity for `months` months from `start`."""
    start = start.replace(day=1)
    totals_df = checkpoint(aggregate_monthly_quantities(customs_lines_df, code_maps_df))
    history_df = totals_df.filter(col("report_date") < start)
    commodities_df = history_df.select("commodity").dropna().distinct()
    model_df = fit_seasonality(
        complete_grid(
            history_df,
            commodities_df,
            history_df.select("report_date"),
            fill={"quantity": 0.0},
        )
    )
    horizon = sequence(
        lit(start), add_months(lit(start), months - 1), expr("INTERVAL 1 MONTH")
    )
    return (
        model_df.withColumn("report_date", explode(horizon))
        .join(totals_df, ["commodity", "report_date"], "left")
        .select(
            "commodity",
            *year_and_month(),
            expr("coalesce(quantity, 0) AS actual_quantity"),
            col("level").alias("baseline_quantity"),
            expr(
                "greatest(level * (1 + coalesce(seasons[month(report_date)], 0)), 0) AS predicted_quantity"
            ),
        )
    )


def import_quantity_forecast(
    spark: SparkSession, input_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Fit each commodity's annual seasonality and return a six-month import forecast alongside actuals."""
    return forecast_imports(
        *read_tables(spark, input_dir, "customs_lines", "code_maps"), start
    )
