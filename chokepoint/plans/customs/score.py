"""Import risk score: flags commodities whose monthly imports fall below their trailing average."""

from collections.abc import Sequence
from operator import le

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from chokepoint.functions.numbers import nearest_whole
from chokepoint.operators.reshape import complete_grid
from chokepoint.operators.scoring import (
    GREEN,
    RED,
    RED_NODE,
    YELLOW,
    Bands,
    assign_band,
)
from chokepoint.operators.series import rank_periods, with_trailing_baseline
from chokepoint.plans.customs.lines import (
    get_dated_lines,
    line_quantity,
    aggregate_monthly_quantities,
    get_tracked_commodities,
    year_and_month,
)
from chokepoint.session import checkpoint
from chokepoint.sources.datasets import Dataset
from chokepoint.sources.raw import read_table, read_tables

BASELINE_MONTHS = 12

# Baselines below this quantity are too small to give a meaningful percentage deviation.
BASELINE_FLOOR = 100_000

IMPORT_BANDS = Bands(
    [(RED_NODE, le, -80), (RED, le, -20), (YELLOW, le, 0)], otherwise=GREEN
)

IMPORT_SCORE = Dataset(
    "import_score",
    """year bigint, month bigint, month_number bigint, commodity string, current_month_quantity bigint,
    avg_previous_12_months_quantity bigint, score double, status_color string""",
)


def score_imports(
    customs_lines: DataFrame,
    code_maps: DataFrame,
    periods: int = BASELINE_MONTHS,
    min_baseline: float = BASELINE_FLOOR,
) -> DataFrame:
    """Compute the import score in a single scan of the raw customs lines."""
    return score_months(
        checkpoint(aggregate_monthly_quantities(customs_lines, code_maps)),
        code_maps,
        periods,
        min_baseline,
    )


def score_months(
    totals: DataFrame,
    code_maps: DataFrame,
    periods: int = BASELINE_MONTHS,
    min_baseline: float = BASELINE_FLOOR,
) -> DataFrame:
    """Score each tracked commodity and month, except the first, against the mean of the previous `periods` months.

    A baseline below `min_baseline` scores 0 and has a null status. The status check uses the rounded baseline,
    to match the published value.
    """
    deviations = _compare_to_baseline(
        totals, get_tracked_commodities(code_maps), ["commodity"], periods, min_baseline
    )
    scores = (
        rank_periods(deviations, ["commodity"], "report_date", "month_number")
        .filter("baseline IS NOT NULL")
        .select(
            *year_and_month(),
            "month_number",
            "commodity",
            nearest_whole(col("quantity")).alias("current_month_quantity"),
            nearest_whole(col("baseline")).alias("avg_previous_12_months_quantity"),
            coalesce("deviation", lit(0.0)).alias("score"),
        )
    )
    return assign_band(
        scores,
        when(col("avg_previous_12_months_quantity") >= min_baseline, col("score")),
        IMPORT_BANDS,
    )


def find_shortfalls(
    customs_lines: DataFrame,
    periods: int = BASELINE_MONTHS,
    min_baseline: float = BASELINE_FLOOR,
) -> DataFrame:
    """Return the months scored Red or Red Node per goods code and origin, including months with no lines."""
    keys = ["customsitem_8_digits", "origin_country"]
    grouped_lines = get_dated_lines(customs_lines).groupBy(*keys, "report_date")
    totals = checkpoint(grouped_lines.agg(F.sum(line_quantity()).alias("quantity")))
    # A mean cannot reach the minimum unless some month does, so prune the other keys before building the grid.
    candidate_keys = (
        totals.filter(col("quantity") >= min_baseline).select(keys).dropna().distinct()
    )
    scores = _compare_to_baseline(
        totals, candidate_keys, keys, periods, min_baseline
    ).select(
        *keys,
        *year_and_month(),
        "quantity",
        "baseline",
        col("deviation").alias("score"),
    )
    return assign_band(scores, col("score"), IMPORT_BANDS).filter(
        col("status_color").isin(RED, RED_NODE)
    )


def import_score(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score and band each commodity's monthly imports against its trailing 12-month mean."""
    scores = score_imports(*read_tables(spark, input_dir, "customs_lines", "code_maps"))
    return IMPORT_SCORE.publish(scores, output_dir)


def import_origin_shortfall(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report import shortfalls by goods code and origin to explain a low import score."""
    return find_shortfalls(read_table(spark, input_dir, "customs_lines"))


def _compare_to_baseline(
    totals: DataFrame,
    entities: DataFrame,
    keys: Sequence[str],
    periods: int,
    min_baseline: float,
) -> DataFrame:
    """Zero-fill each entity's missing months, then add the trailing baseline and the deviation from it.

    A month absent from the entire feed is treated as a data gap and is not zero-filled.
    """
    grid = complete_grid(
        totals, entities, totals.select("report_date"), fill={"quantity": 0.0}
    )
    return with_trailing_baseline(
        grid, keys, ["report_date"], "quantity", periods, min_baseline
    )
