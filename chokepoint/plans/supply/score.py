"""Supply scoring: a commodity is at risk when its latest global supply is below its trailing average."""

from collections.abc import Mapping, Sequence
from datetime import date
from operator import le, lt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, col, expr, lit, try_divide, when

from chokepoint.functions.dates import DAY_FIRST, MONTH_FIRST, YEAR_FIRST
from chokepoint.functions.numbers import clamp, sum_columns
from chokepoint.operators.cleaning import parse_dates, union_feeds
from chokepoint.operators.joins import find_unreferenced_dimension_rows
from chokepoint.operators.lookups import (
    classify,
    get_code_map,
    map_codes,
    get_map_entries,
)
from chokepoint.operators.ordering import with_preceding_values
from chokepoint.operators.reshape import fan_out
from chokepoint.operators.scoring import (
    GREEN,
    RED,
    RED_NODE,
    YELLOW,
    Bands,
    assign_band,
)
from chokepoint.operators.series import rank_periods, with_trailing_baseline
from chokepoint.plans.supply.reports import (
    CRUDE,
    DEMAND,
    IMPORTS,
    OIL_UNIT_NAME,
    OTHER_SOURCES,
    REFINERY_OUTPUT,
    DEFAULT_START_DATE,
    STOCK_CHANGE,
    WELL_OUTPUT,
    get_industrial_production,
    parse_observed_values,
)
from chokepoint.session import checkpoint
from chokepoint.settings import TASK_ROWS
from chokepoint.sources.datasets import Dataset
from chokepoint.sources.raw import filter_feeds, read_table, read_tables

BASELINE_REPORTS = 3

_NAME_COLUMN = "mapped_commodity_name"

# The scoring jobs parse ambiguous agricultural dates as month-first.
AGRI_DATE_FORMATS = (YEAR_FIRST, MONTH_FIRST, DAY_FIRST)

# Maps each balance measure to its source attribute in the agricultural feed.
AGRI_ATTRIBUTES = {
    "domestic_consumption": "Domestic Consumption",
    "production": "Production",
    "total_supply": "Total Supply",
}

# The oil feed has a single crude product, which maps to both dashboard grades.
CRUDE_GRADES = {"Crude Oil": ("Brent", "Crude Oil (WTI)")}

SUPPLY_BANDS = Bands(
    [(RED_NODE, lt, -80), (RED, le, -5), (YELLOW, le, 0)], otherwise=GREEN
)

SUPPLY_SCORE = Dataset(
    "supply_score",
    """mapped_commodity_name string, month_num bigint, report_date date, sub_commodity string,
    domestic_consumption double, production double, total_supply double, supply_consumption double,
    score double, status_color string""",
)


def compute_supply_balance(
    supply_reports: DataFrame,
    code_maps: DataFrame,
    since: date = DEFAULT_START_DATE,
    by: Sequence[str] = (),
) -> DataFrame:
    """Sum global consumption, production and supply across all three feeds per sub-commodity, date and `by` columns."""
    agri_df = _agri_reports(supply_reports, list(AGRI_ATTRIBUTES.values()))
    agri_rules = {
        measure: col("attribute_description") == name
        for measure, name in AGRI_ATTRIBUTES.items()
    }

    flow = col("flow_breakdown")
    is_balance_flow = flow.isin(
        WELL_OUTPUT, REFINERY_OUTPUT, IMPORTS, STOCK_CHANGE, OTHER_SOURCES, DEMAND
    )
    oil_df = filter_feeds(supply_reports, "oil").filter(
        is_balance_flow & col("unit_description").startswith(OIL_UNIT_NAME)
    )
    oil_df = map_codes(
        oil_df,
        col("energy_product"),
        get_code_map(code_maps, "oil_product"),
        "sub_commodity",
    )
    oil_df = parse_observed_values(oil_df.filter("sub_commodity IS NOT NULL"))
    oil_df = parse_dates(oil_df, "date", [DAY_FIRST], "report_date", required=True)
    is_production = flow == when(col("energy_product") == CRUDE, WELL_OUTPUT).otherwise(
        REFINERY_OUTPUT
    )
    oil_rules = {
        "domestic_consumption": flow == DEMAND,
        "production": is_production,
        "total_supply": is_production | flow.isin(IMPORTS, STOCK_CHANGE),
    }

    industrial_rules = {
        "domestic_consumption": lit(False),
        "production": lit(True),
        "total_supply": lit(True),
    }
    contributions_df = union_feeds(
        _compute_contributions(agri_df, agri_rules, by),
        _compute_contributions(oil_df, oil_rules, by),
        _compute_contributions(
            get_industrial_production(supply_reports), industrial_rules, by
        ),
    )
    return (
        contributions_df.filter(col("report_date") >= since)
        .groupBy(*by, "sub_commodity", "report_date")
        .agg(*sum_columns(*AGRI_ATTRIBUTES))
    )


def map_balance_names(balance_df: DataFrame, code_maps: DataFrame) -> DataFrame:
    """Map each sub-commodity in the balance to its dashboard names, stored in `mapped_commodity_name`."""
    rules = get_code_map(code_maps, "supply_equals"), get_map_entries(
        code_maps, "supply_contains"
    )
    return fan_out(
        classify(checkpoint(balance_df), "sub_commodity", *rules, _NAME_COLUMN),
        "sub_commodity",
        CRUDE_GRADES,
        _NAME_COLUMN,
    )


def score_supply(
    balance_df: DataFrame,
    code_maps: DataFrame,
    own_baseline: bool = False,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Map the balance to dashboard commodities, then score and band the rows on each commodity's latest date.

    The baseline averages the commodity's preceding rows, which may include other sub-commodities on the same date;
    `own_baseline` limits it to the same sub-commodity. Supply universe commodities without data get a null-filled row.

    A commodity can have any number of sub-commodities, so its distinct dates are ranked separately and long series
    are sorted in slices.
    """
    mapped_df = checkpoint(map_balance_names(balance_df, code_maps))
    date_ranks_df = rank_periods(
        mapped_df.select(_NAME_COLUMN, "report_date").distinct(),
        [_NAME_COLUMN],
        "report_date",
        "month_num",
    )
    series_keys = [_NAME_COLUMN, "sub_commodity"] if own_baseline else [_NAME_COLUMN]
    order_cols = ["report_date", "sub_commodity"]
    windowed_df = with_preceding_values(
        mapped_df, series_keys, order_cols, "total_supply", BASELINE_REPORTS, task_rows
    )
    trailing_mean = expr(
        "try_divide(aggregate(preceding, 0D, (total, value) -> total + value), size(preceding))"
    )
    scored_df = (
        windowed_df.withColumn(
            "baseline",
            clamp(trailing_mean, array_min("preceding"), array_max("preceding")),
        )
        .join(date_ranks_df, [_NAME_COLUMN, "report_date"])
        .withColumn("score", when(col("month_num") == 1, _supply_change()))
    )
    missing_df = find_unreferenced_dimension_rows(
        mapped_df, get_code_map(code_maps, "supply_universe"), _NAME_COLUMN, "code"
    )
    all_scores_df = union_feeds(
        scored_df, missing_df.selectExpr(f"code AS {_NAME_COLUMN}")
    ).select(
        _NAME_COLUMN,
        "month_num",
        "report_date",
        "sub_commodity",
        *AGRI_ATTRIBUTES,
        expr("total_supply - domestic_consumption AS supply_consumption"),
        "score",
    )
    return assign_band(all_scores_df, col("score"), SUPPLY_BANDS)


def score_countries(
    supply_reports: DataFrame, since: date = DEFAULT_START_DATE
) -> DataFrame:
    """Score agricultural supply per sub-commodity, country and date against that series' trailing baseline."""
    series_keys = ["sub_commodity", "country_name"]
    reports_df = _agri_reports(
        supply_reports.filter("value IS NOT NULL"), [AGRI_ATTRIBUTES["total_supply"]]
    )
    recent_df = reports_df.filter(col("report_date") >= since)
    totals_df = recent_df.groupBy(*series_keys, "report_date").agg(
        F.sum("value").alias("total_supply")
    )
    baseline_df = with_trailing_baseline(
        totals_df, series_keys, ["report_date"], "total_supply", BASELINE_REPORTS
    )
    scores_df = rank_periods(
        baseline_df, series_keys, "report_date", "month_num"
    ).select(
        *series_keys,
        "report_date",
        "month_num",
        "total_supply",
        "baseline",
        _supply_change().alias("score"),
    )
    # Unchanged values are common, so round to keep floating-point error from moving a zero score into another band.
    return assign_band(scores_df, F.round("score", 6), SUPPLY_BANDS)


def supply_balance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate agricultural, oil and industrial reports into global production, consumption and supply."""
    return compute_supply_balance(
        *read_tables(spark, input_dir, "supply_reports", "code_maps")
    )


def supply_score(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    since: date = DEFAULT_START_DATE,
    own_baseline: bool = False,
) -> DataFrame:
    """Score and band each commodity's latest global supply against the average of the previous three reports."""
    supply_reports, code_maps = read_tables(
        spark, input_dir, "supply_reports", "code_maps"
    )
    scores_df = score_supply(
        compute_supply_balance(supply_reports, code_maps, since),
        code_maps,
        own_baseline,
    )
    return SUPPLY_SCORE.publish(scores_df, output_dir)


def country_supply_score(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute country-level scores to explain each crop's overall supply score."""
    return score_countries(read_table(spark, input_dir, "supply_reports"))


def _agri_reports(supply_reports: DataFrame, attributes: Sequence[str]) -> DataFrame:
    reports_df = filter_feeds(supply_reports, "agri").withColumnRenamed(
        "commodity_description", "sub_commodity"
    )
    reports_df = reports_df.filter(
        col("sub_commodity").isNotNull()
        & col("attribute_description").isin(*attributes)
    )
    return parse_dates(
        reports_df, "date", AGRI_DATE_FORMATS, "report_date", required=True
    )


def _compute_contributions(
    reports_df: DataFrame, rules: Mapping[str, Column], by: Sequence[str]
) -> DataFrame:
    """Return each report's contribution to each measure: its value if the measure's condition is true, otherwise 0."""
    measures = (
        when(condition, col("value")).otherwise(0.0).alias(measure)
        for measure, condition in rules.items()
    )
    return reports_df.select(*by, "sub_commodity", "report_date", *measures)


def _supply_change() -> Column:
    return (try_divide("total_supply", "baseline") - 1) * 100
