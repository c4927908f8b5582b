"""Nowcast world exports for months that some reporters have not filed yet."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    when,
)

from chokepoint.functions.dates import COMPACT_MONTH
from chokepoint.functions.numbers import is_finite_positive
from chokepoint.operators.cleaning import parse_dates, union_feeds
from chokepoint.operators.lookups import map_codes
from chokepoint.operators.reshape import complete_grid
from chokepoint.plans.trade.flows import filter_bilateral_flows, get_numeric_hs6_map
from chokepoint.session import checkpoint
from chokepoint.sources.raw import read_tables


def estimate_exports(
    trade_exports: DataFrame, code_maps: DataFrame, lookback_filings: int = 3
) -> DataFrame:
    """Return the reported weight and the imputed weight of missing reporters per commodity and month.

    Imputation uses the reporter's mean over its last `lookback_filings` filed months, counting missing weights as 0.
    """
    flows = filter_bilateral_flows(trade_exports).filter("reportercode IS NOT NULL")
    flows = map_codes(
        flows, col("cmdcode"), get_numeric_hs6_map(code_maps), "commodity"
    )
    reported_weight = F.sum(when(is_finite_positive("netwgt"), col("netwgt"))).alias(
        "reported"
    )
    totals = flows.groupBy("reportercode", "period", "commodity").agg(reported_weight)
    totals = checkpoint(
        parse_dates(totals, "period", [COMPACT_MONTH], "period_date", required=True)
    )
    months = totals.select("period_date")
    weights = totals.dropna(subset=["commodity", "reported"])

    filed_months = (
        totals.select("reportercode", "period_date")
        .distinct()
        .withColumn("is_filed", lit(True))
    )
    running_filing_count = count("is_filed").over(
        Window.partitionBy("reportercode").orderBy("period_date")
    )
    calendar = complete_grid(
        filed_months, totals.select("reportercode").distinct(), months
    ).withColumn("filing", running_filing_count)
    # Each weight contributes to the rolling mean for its own filing and the next `lookback_filings - 1` filings.
    rolling_means = (
        weights.join(calendar, ["reportercode", "period_date"])
        .withColumn(
            "filing", explode(sequence("filing", col("filing") + lookback_filings - 1))
        )
        .groupBy("reportercode", "filing", "commodity")
        .agg(
            (F.sum("reported") / least("filing", lit(lookback_filings))).alias(
                "estimate"
            )
        )
    )
    estimates = calendar.filter("is_filed IS NULL").join(
        rolling_means, ["reportercode", "filing"]
    )
    monthly_totals = (
        union_feeds(weights, estimates)
        .groupBy("commodity", "period_date")
        .agg(
            F.sum("reported").alias("reported_netwgt"),
            F.sum("estimate").alias("estimated_netwgt"),
            F.sum(coalesce("reported", "estimate")).alias("total_netwgt"),
            count("estimate").alias("missing_reporters"),
        )
    )
    return complete_grid(
        monthly_totals, totals.select("commodity").dropna().distinct(), months
    ).fillna(0)


def export_nowcast(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate monthly world exports, imputing missing reporters so the incomplete quarter can be assessed."""
    return estimate_exports(
        *read_tables(spark, input_dir, "trade_exports", "code_maps")
    )
