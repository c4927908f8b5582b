"""Export score: flag commodities whose world exports fall by more than reduced reporting coverage explains."""

from collections.abc import Sequence
from datetime import datetime
from operator import le, lt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, month, year

from chokepoint.functions.dates import COMPACT_MONTH, previous_quarter, quarter_key
from chokepoint.functions.numbers import sum_columns
from chokepoint.operators.cleaning import parse_dates
from chokepoint.operators.joins import broadcast_if_small
from chokepoint.operators.lookups import get_code_map, get_distinct_values
from chokepoint.operators.reshape import complete_grid, fan_out
from chokepoint.operators.scoring import (
    GREEN,
    RED,
    RED_NODE,
    YELLOW,
    Bands,
    assign_band,
    adjust_for_coverage,
)
from chokepoint.operators.series import (
    drop_latest_period,
    with_period_change,
    rank_periods,
)
from chokepoint.plans.trade.flows import (
    LANE_KEY,
    filter_bilateral_flows,
    with_commodity,
)
from chokepoint.session import checkpoint, stage
from chokepoint.sources.datasets import Dataset
from chokepoint.sources.raw import landed_since, read_table, read_tables

# Trade statistics have a single crude oil commodity, which maps to both crude oils on the dashboard.
CRUDE_NAMES = {"Crude Oil": ("Crude Oil", "Brent")}

# Dashboard commodities that are included even though no HS code maps to them.
UNCODED_COMMODITIES = ("Brent", "Jet Fuel")

# Default timestamp of the earlier publication used as the baseline for restatements.
PUBLISHED_AT = datetime(2025, 1, 1)

EXPORT_BANDS = Bands(
    [(RED_NODE, le, -40), (RED, le, -10), (YELLOW, lt, 0)], otherwise=GREEN
)

EXPORT_SCORE = Dataset(
    "export_score",
    """mapped_commodity_name string, refyear bigint, quarter bigint, quarter_num bigint, total_netwgt double,
    prev_total_netwgt double, record_count bigint, total_availability_records double, netwgt_qoq_change double,
    totalrecords_qoq_change double, avg_totalrecords_change double, worldwide_exports_score_continuous double,
    availability_adjusted_score double, availability_adjusted_score_normalized double, status_color string""",
)


def get_quarterly_flows(trade_exports: DataFrame) -> DataFrame:
    """Keep export rows with a weight, year and valid month, and add `quarter_num` and a `records` count of 1."""
    valid_exports = trade_exports.filter(
        "netwgt IS NOT NULL AND refyear IS NOT NULL AND refmonth BETWEEN 1 AND 12"
    )
    quarter = quarter_key(col("refyear"), col("refmonth"))
    return valid_exports.withColumns({"quarter_num": quarter, "records": lit(1)})


def aggregate_quarterly_totals(
    flows: DataFrame,
    trade_releases: DataFrame,
    code_maps: DataFrame,
    pad_codes: bool = False,
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate `get_quarterly_flows` output to weight, row count and `coverage` per commodity, quarter and `by`.

    Coverage is the sum, over all export rows, of the record count the row's reporter published for the quarter.
    """
    mapped_flows = with_commodity(flows, code_maps, pad_codes=pad_codes)
    reporter_totals = mapped_flows.groupBy(
        *by, "commodity", "quarter_num", "reportercode"
    ).agg(*sum_columns("netwgt", "records"))
    releases = parse_dates(trade_releases, "period", [COMPACT_MONTH], required=True)
    releases = releases.withColumn(
        "quarter_num", quarter_key(year("period"), month("period"))
    )
    published_counts = releases.groupBy("reportercode", "quarter_num").agg(
        expr("sum(double(totalrecords)) AS published")
    )
    joined = reporter_totals.join(
        broadcast_if_small(published_counts), ["reportercode", "quarter_num"], "left"
    )
    return (
        fan_out(joined, "commodity", CRUDE_NAMES)
        .groupBy(*by, "commodity", "quarter_num")
        .agg(
            F.sum("netwgt").alias("total_netwgt"),
            F.sum("records").alias("record_count"),
            expr("sum(records * coalesce(published, 0)) AS coverage"),
        )
    )


def score_quarters(totals: DataFrame, code_maps: DataFrame) -> DataFrame:
    """Score and band every commodity for each quarter in `totals`, excluding the latest (incomplete) quarter."""
    complete_quarters = drop_latest_period(totals, "quarter_num")
    changes = _with_quarterly_change(
        complete_quarters,
        ["commodity"],
        "total_netwgt",
        "prev_total_netwgt",
        "netwgt_qoq_change",
    )
    changes = _with_quarterly_change(
        changes, ["commodity"], "coverage", "prev_coverage", "totalrecords_qoq_change"
    )
    commodities = get_distinct_values(
        get_code_map(code_maps, "hs6").select("label"), "commodity", UNCODED_COMMODITIES
    )
    grid = complete_grid(
        changes,
        commodities,
        complete_quarters.select("quarter_num"),
        fill={"record_count": 0},
    )
    scores = adjust_for_coverage(
        grid, ["commodity"], "netwgt_qoq_change", "totalrecords_qoq_change"
    )
    return assign_band(scores, col("clamped"), EXPORT_BANDS).selectExpr(
        "commodity AS mapped_commodity_name",
        "floor(quarter_num / 10) AS refyear",
        "pmod(quarter_num, 10) AS quarter",
        "quarter_num",
        "total_netwgt",
        "prev_total_netwgt",
        "record_count",
        "coverage AS total_availability_records",
        "netwgt_qoq_change",
        "totalrecords_qoq_change",
        "mean_coverage_change AS avg_totalrecords_change",
        "netwgt_qoq_change AS worldwide_exports_score_continuous",
        "adjusted AS availability_adjusted_score",
        "clamped AS availability_adjusted_score_normalized",
        "status_color",
    )


def score_exports(
    trade_exports: DataFrame,
    trade_releases: DataFrame,
    code_maps: DataFrame,
    pad_codes: bool = False,
) -> DataFrame:
    """Compute the export score from the raw tables. HS codes with a leading zero match only if `pad_codes` is set."""
    totals = aggregate_quarterly_totals(
        get_quarterly_flows(trade_exports), trade_releases, code_maps, pad_codes
    )
    return score_quarters(checkpoint(totals), code_maps)


def compare_publications(
    trade_exports: DataFrame,
    trade_releases: DataFrame,
    code_maps: DataFrame,
    published_at: datetime = PUBLISHED_AT,
) -> DataFrame:
    """Compare scores from rows loaded before `published_at` with scores from all rows, using a single scan."""
    exports = get_quarterly_flows(trade_exports).withColumn(
        "late", landed_since(published_at)
    )
    totals = checkpoint(
        aggregate_quarterly_totals(exports, trade_releases, code_maps, by=["late"])
    )
    measures = sum_columns("total_netwgt", "record_count", "coverage")
    join_keys = ["mapped_commodity_name", "quarter_num"]

    def compute_scores(prefix: str, quarterly_totals: DataFrame) -> DataFrame:
        return score_quarters(quarterly_totals, code_maps).selectExpr(
            *join_keys,
            f"total_netwgt AS {prefix}_netwgt",
            f"availability_adjusted_score_normalized AS {prefix}_score",
            f"status_color AS {prefix}_status",
            f"record_count AS {prefix}_records",
        )

    earlier_scores = compute_scores("earlier", totals.filter("NOT late"))
    current_scores = compute_scores(
        "current", totals.groupBy("commodity", "quarter_num").agg(*measures)
    )
    return earlier_scores.join(current_scores, join_keys, "left").selectExpr(
        *join_keys,
        *(
            f"{prefix}_{measure}"
            for measure in ("netwgt", "score", "status")
            for prefix in ("earlier", "current")
        ),
        "current_records - earlier_records AS added_records",
        "earlier_status IS DISTINCT FROM current_status AS status_changed",
    )


def compute_lane_changes(trade_exports: DataFrame) -> DataFrame:
    """Compute each lane's quarter-over-quarter weight change for complete quarters with data, using a single scan."""
    flows = get_quarterly_flows(filter_bilateral_flows(trade_exports)).dropna(
        subset=LANE_KEY
    )
    totals = stage(
        flows.groupBy(*LANE_KEY, "quarter_num").agg(
            F.sum("netwgt").alias("total_netwgt")
        )
    )
    complete_quarters = drop_latest_period(totals, "quarter_num")
    changes = _with_quarterly_change(
        complete_quarters,
        LANE_KEY,
        "total_netwgt",
        "prev_total_netwgt",
        "netwgt_qoq_change",
    )
    return rank_periods(changes, LANE_KEY, "quarter_num", "recency_rank")


def export_score(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pad_codes: bool = False,
) -> DataFrame:
    """Score and band each commodity's quarterly change in world exports, adjusted for reporting coverage."""
    tables = read_tables(
        spark, input_dir, "trade_exports", "trade_releases", "code_maps"
    )
    return EXPORT_SCORE.publish(score_exports(*tables, pad_codes), output_dir)


def export_score_restatement(
    spark: SparkSession, input_dir: str, published_at: datetime = PUBLISHED_AT
) -> DataFrame:
    """Show how late filings and new quarters have changed export scores since they were published."""
    tables = read_tables(
        spark, input_dir, "trade_exports", "trade_releases", "code_maps"
    )
    return compare_publications(*tables, published_at)


def export_lane_change(spark: SparkSession, input_dir: str) -> DataFrame:
    """Break down the quarterly change behind an export score by lane (exporter, importer and HS code)."""
    return compute_lane_changes(read_table(spark, input_dir, "trade_exports"))


def _with_quarterly_change(
    totals: DataFrame,
    keys: Sequence[str],
    value_col: str,
    previous_col: str,
    change_col: str,
) -> DataFrame:
    """Add the change from the previous calendar quarter; 0 if that quarter is missing or its total is not positive."""
    options = {"adjacent": previous_quarter, "default": 0.0, "positive_base": True}
    return with_period_change(
        totals,
        keys,
        "quarter_num",
        value_col,
        previous=previous_col,
        change=change_col,
        **options,
    )
