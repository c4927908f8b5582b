"""Evaluate the scores as early warning signals by checking whether a red status preceded a fall in imports."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, explode, expr, lit, struct, trunc

from chokepoint.functions.dates import month_start
from chokepoint.operators.cleaning import union_feeds
from chokepoint.operators.scoring import RED, RED_NODE
from chokepoint.plans.customs.score import score_imports
from chokepoint.plans.freight.score import shipping_score_backtest
from chokepoint.plans.news.score import news_score_backtest
from chokepoint.plans.prices.score import score_prices
from chokepoint.settings import AS_OF
from chokepoint.sources.raw import read_tables


def compute_warning_hit_rates(
    signals: Mapping[str, DataFrame],
    import_scores: DataFrame,
    lead_months: Sequence[int] = (1, 2, 3),
) -> DataFrame:
    """Compute the confusion matrix, precision and recall per signal, commodity and lead time in months.

    Each signal must have commodity, date and status columns, in that order. A month counts as a warning if any status
    on the signal's latest date in that month is red. Warnings are evaluated against red import score months.
    """
    is_red = col("status_color").isin(RED, RED_NODE)
    columns = "signal", "commodity", "day", "status_color"
    warnings = (
        union_feeds(
            *(df.select(lit(name), "*").toDF(*columns) for name, df in signals.items())
        )
        .dropna(subset=["day", "status_color"])
        .groupBy("signal", "commodity", trunc("day", "month").alias("issued"))
        .agg(F.max(struct("day", is_red.alias("red")))["red"].alias("warned"))
        .withColumn("lead_months", explode(lit(list(lead_months))))
        .withColumn("due", add_months("issued", "lead_months"))
    )
    outcomes = import_scores.select(
        "commodity",
        month_start(col("year"), col("month")).alias("due"),
        is_red.alias("red"),
    )
    labeled_warnings = warnings.join(outcomes.dropna(), ["commodity", "due"])
    confusion_counts = labeled_warnings.groupBy(
        "signal", "commodity", col("lead_months").cast("bigint")
    ).agg(
        expr("count_if(warned AND red) AS hits"),
        expr("count_if(warned AND NOT red) AS false_alarms"),
        expr("count_if(NOT warned AND red) AS misses"),
        expr("count_if(NOT warned AND NOT red) AS quiet"),
    )
    return confusion_counts.selectExpr(
        "*",
        "try_divide(hits, hits + false_alarms) AS precision",
        "try_divide(hits, hits + misses) AS recall",
    )


def import_warning_hit_rate(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report how often a red price, news or shipping status was followed by a red import month."""
    price_bars, customs_lines, code_maps = read_tables(
        spark, input_dir, "price_bars", "customs_lines", "code_maps"
    )
    signals = {
        "price": score_prices(price_bars, code_maps).select(
            "mapped_commodity_name", "parsed_date", "status_color"
        ),
        "news": news_score_backtest(spark, input_dir, as_of).select(
            "commodity", "as_of", "status_color"
        ),
        "shipping": shipping_score_backtest(spark, input_dir, as_of).select(
            "commodity_name", "as_of", "status_color"
        ),
    }
    return compute_warning_hit_rates(signals, score_imports(customs_lines, code_maps))
