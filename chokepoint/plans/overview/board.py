"""The risk board: each commodity's current status for all six scores, and status changes between snapshots."""

from collections.abc import Mapping
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit, to_date, when

from chokepoint.functions.names import apply_aliases
from chokepoint.functions.numbers import sum_columns
from chokepoint.operators.cleaning import conform_to_schema, union_feeds
from chokepoint.operators.reshape import unpivot_groups
from chokepoint.operators.scoring import BEST_TO_WORST, RED
from chokepoint.operators.series import rank_periods
from chokepoint.plans.customs.lines import aggregate_monthly_quantities
from chokepoint.plans.customs.score import IMPORT_SCORE, score_imports, score_months
from chokepoint.plans.dimensions.crosswalk import CROSSWALK
from chokepoint.plans.freight.score import (
    SHIPPING_SCORE,
    aggregate_daily_quotes,
    score_daily_quotes,
    score_shipping,
)
from chokepoint.plans.news.score import (
    NEWS_SCORE,
    count_stories_by_window,
    join_scores_to_crosswalk,
    score_news,
    score_windows,
)
from chokepoint.plans.news.stories import count_daily_stories, get_market_stories
from chokepoint.plans.prices.bars import get_daily_bars
from chokepoint.plans.prices.score import (
    PRICE_SCORE,
    band_weekly_scores,
    score_prices,
    resample_weekly,
)
from chokepoint.plans.supply.score import (
    SUPPLY_SCORE,
    compute_supply_balance,
    score_supply,
)
from chokepoint.plans.trade.score import (
    EXPORT_SCORE,
    get_quarterly_flows,
    aggregate_quarterly_totals,
    score_exports,
    score_quarters,
)
from chokepoint.session import checkpoint, run_concurrently
from chokepoint.settings import AS_OF
from chokepoint.sources.raw import RawTables, read_table
from chokepoint.sources.stored import StoredTable

SCORES = ("price", "news", "shipping", "import", "export", "supply")

# Map score-specific commodity names to the canonical names used by the other scores.
BOARD_ALIASES = {"Crude Oil (WTI)": "Crude Oil"}


def combine_scores(
    prices: DataFrame,
    news: DataFrame,
    shipping: DataFrame,
    imports: DataFrame,
    exports: DataFrame,
    supply: DataFrame,
) -> DataFrame:
    """Combine the six score tables into each commodity's worst current status, per score and overall."""
    name_col = "mapped_commodity_name"
    # Every commodity has a row in every quarter, so its latest quarter is also the table's latest quarter.
    current_scores = {
        "price": prices.filter("latest_week_rank = 1"),
        "news": news,
        "shipping": shipping.withColumnRenamed("commodity_name", name_col),
        "import": imports.filter("month_number = 1").withColumnRenamed(
            "commodity", name_col
        ),
        "export": rank_periods(exports, [name_col], "quarter_num", "age").filter(
            "age = 1"
        ),
        "supply": supply.filter("month_num = 1"),
    }
    status_order = lit(list(BEST_TO_WORST))
    severity = _severity("status_color")
    signals = union_feeds(
        *(
            df.select(name_col, lit(score).alias("score"), "status_color")
            for score, df in current_scores.items()
        )
    )

    def max_severity(score: str) -> Column:
        return F.max(when(col("score") == score, severity))

    red_indicators = (
        when(max_severity(score) >= BEST_TO_WORST.index(RED), 1).otherwise(0)
        for score in SCORES
    )
    return (
        signals.filter(col(name_col).isNotNull())
        .groupBy(apply_aliases(col(name_col), BOARD_ALIASES).alias("commodity"))
        .agg(
            *(
                get(status_order, max_severity(score)).alias(f"{score}_status")
                for score in SCORES
            ),
            get(status_order, F.max(severity)).alias("worst_status"),
            sum(red_indicators).cast("bigint").alias("red_signals"),
        )
    )


def build_risk_board(
    spark: SparkSession, read_raw: RawTables, as_of: date = AS_OF
) -> DataFrame:
    """Compute the risk board from the raw tables, which `read_raw` loads by name."""
    code_maps = read_raw("code_maps")
    crosswalk = conform_to_schema(read_raw("commodity_crosswalk"), CROSSWALK.columns)
    score_tasks = {
        "prices": lambda: score_prices(read_raw("price_bars"), code_maps),
        "news": lambda: score_news(read_raw("news_stories"), crosswalk, as_of),
        "shipping": lambda: score_shipping(
            read_raw("freight_quotes"), code_maps, as_of
        ),
        "imports": lambda: score_imports(read_raw("customs_lines"), code_maps),
        "exports": lambda: score_exports(
            read_raw("trade_exports"), read_raw("trade_releases"), code_maps
        ),
        "supply": lambda: score_supply(
            compute_supply_balance(read_raw("supply_reports"), code_maps), code_maps
        ),
    }
    return combine_scores(**run_concurrently(spark, score_tasks))


def build_board_snapshots(
    spark: SparkSession, read_raw: RawTables, days: Mapping[str, date]
) -> dict[str, DataFrame]:
    """Build a point-in-time board for each named date, using only rows loaded by the end of that day.

    Facts are pre-aggregated once, grouped by the earliest snapshot date on which they were available. Each snapshot
    then rolls up the partial aggregates up to its own date.
    """
    code_maps = read_raw("code_maps")
    crosswalk = conform_to_schema(read_raw("commodity_crosswalk"), CROSSWALK.columns)
    known_on = coalesce(
        *(when(to_date("loaded_at") <= day, lit(day)) for day in sorted(days.values()))
    )
    snapshot_keys = ["known_on"]

    def read_facts(name: str) -> DataFrame:
        return read_raw(name).withColumn("known_on", known_on)

    partial_aggs = {
        "prices": resample_weekly(
            get_daily_bars(read_facts("price_bars"), ["commodity"], dated=False),
            by=snapshot_keys,
        ),
        "news": count_daily_stories(
            get_market_stories(read_facts("news_stories"), snapshot_keys), snapshot_keys
        ),
        "shipping": aggregate_daily_quotes(read_facts("freight_quotes"), snapshot_keys),
        "imports": aggregate_monthly_quantities(
            read_facts("customs_lines"), code_maps, snapshot_keys
        ),
        "exports": aggregate_quarterly_totals(
            get_quarterly_flows(read_facts("trade_exports")),
            read_raw("trade_releases"),
            code_maps,
            by=snapshot_keys,
        ),
        "supply": compute_supply_balance(
            read_facts("supply_reports"), code_maps, by=snapshot_keys
        ),
    }
    partial_aggs = run_concurrently(
        spark, {name: partial(checkpoint, df) for name, df in partial_aggs.items()}
    )

    def build_snapshot(day: date) -> DataFrame:
        available = {
            name: df.filter(col("known_on") <= day) for name, df in partial_aggs.items()
        }

        def sum_by_keys(name: str, *keys: str) -> DataFrame:
            return checkpoint(
                available[name]
                .groupBy(*keys)
                .agg(*sum_columns(*available[name].drop(*snapshot_keys, *keys).columns))
            )

        score_tasks = {
            "prices": lambda: band_weekly_scores(
                resample_weekly(available["prices"]), code_maps
            ),
            "news": lambda: join_scores_to_crosswalk(
                score_windows(count_stories_by_window(available["news"], day)),
                crosswalk,
            ),
            "shipping": lambda: score_daily_quotes(
                available["shipping"], code_maps, day
            ),
            "imports": lambda: score_months(
                sum_by_keys("imports", "commodity", "report_date"), code_maps
            ),
            "exports": lambda: score_quarters(
                sum_by_keys("exports", "commodity", "quarter_num"), code_maps
            ),
            "supply": lambda: score_supply(
                sum_by_keys("supply", "sub_commodity", "report_date"), code_maps
            ),
        }
        return combine_scores(**run_concurrently(spark, score_tasks))

    return run_concurrently(
        spark, {name: partial(build_snapshot, day) for name, day in days.items()}
    )


def compare_boards(earlier: DataFrame, current: DataFrame) -> DataFrame:
    """Return one row per commodity and score whose status changed between two boards, with the change `direction`."""

    def unpivot_statuses(board: DataFrame, status_col: str) -> DataFrame:
        return unpivot_groups(
            board,
            ["commodity"],
            {score: {status_col: f"{score}_status"} for score in SCORES},
            "score",
        )

    before = _severity("earlier_status")
    after = _severity("current_status")
    direction = (
        when(before.isNull(), "gained")
        .when(after.isNull(), "lost")
        .when(after > before, "worse")
    )
    return (
        unpivot_statuses(earlier, "earlier_status")
        .join(
            unpivot_statuses(current, "current_status"), ["commodity", "score"], "full"
        )
        .filter("earlier_status IS DISTINCT FROM current_status")
        .withColumn("direction", direction.otherwise("better"))
    )


def risk_board(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF, from_stored: bool = False
) -> DataFrame:
    """Return each commodity's current status for all six scores, one column per score.

    With `from_stored`, `input_dir` is the output directory of a score refresh, and no raw tables are read.
    """
    if from_stored:
        datasets = (
            PRICE_SCORE,
            NEWS_SCORE,
            SHIPPING_SCORE,
            IMPORT_SCORE,
            EXPORT_SCORE,
            SUPPLY_SCORE,
        )
        return combine_scores(
            *(
                StoredTable.open(spark, input_dir, dataset.name).read()
                for dataset in datasets
            )
        )
    return build_risk_board(spark, partial(read_table, spark, input_dir), as_of)


def risk_board_changes(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF, days: int = 7
) -> DataFrame:
    """List the statuses that have changed in the last `days` days, for alerts.

    Each snapshot uses only the rows loaded by the end of its date. Trade releases, the crosswalk and the code maps
    have no load timestamp, so both snapshots use their current versions.
    """
    snapshot_dates = {"earlier": as_of - timedelta(days), "current": as_of}
    return compare_boards(
        **build_board_snapshots(
            spark, partial(read_table, spark, input_dir), snapshot_dates
        )
    )


def _severity(status_col: str) -> Column:
    """Map a status to its severity rank, from best (0) to worst. Missing or unknown statuses map to null."""
    return coalesce(
        *(
            when(col(status_col) == status, rank)
            for rank, status in enumerate(BEST_TO_WORST)
        )
    )
