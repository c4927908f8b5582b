"""Compare default and optional scoring rules to assess the impact of enabling each option.

Three scores default to a legacy rule to keep historical results comparable, and each offers a more robust alternative.
"""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from chokepoint.functions.numbers import sum_columns
from chokepoint.operators.cleaning import union_feeds
from chokepoint.operators.scoring import assign_band
from chokepoint.plans.news.score import (
    NEWS_BANDS,
    count_stories_by_window,
    score_windows,
)
from chokepoint.plans.news.stories import count_daily_stories, get_market_stories
from chokepoint.plans.supply.score import compute_supply_balance, score_supply
from chokepoint.plans.trade.score import (
    get_quarterly_flows,
    aggregate_quarterly_totals,
    score_quarters,
)
from chokepoint.session import checkpoint, run_concurrently
from chokepoint.settings import AS_OF
from chokepoint.sources.raw import read_tables


def status_changes(option: str, scores: Callable[[bool], DataFrame]) -> DataFrame:
    """Return the items whose status changes when `option` is enabled.

    `scores` takes a flag indicating whether the option is enabled and returns a DataFrame with
    `commodity`, `item`, `score` and `status_color` columns.
    """

    def get_variant_scores(prefix: str, enabled: bool) -> DataFrame:
        scores_df = scores(enabled).select("commodity", "item", "score", "status_color")
        return scores_df.withColumnsRenamed(
            {"score": f"{prefix}_score", "status_color": f"{prefix}_status"}
        )

    joined_df = get_variant_scores("default", enabled=False).join(
        get_variant_scores("optional", enabled=True), ["commodity", "item"], "full"
    )
    return joined_df.filter("default_status IS DISTINCT FROM optional_status").select(
        lit(option).alias("option"), "*"
    )


def score_rule_changes(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the status changes from enabling smooth news damping, padded goods codes or per-product baselines."""
    table_names = (
        "news_stories",
        "trade_exports",
        "trade_releases",
        "supply_reports",
        "code_maps",
    )
    stories_df, exports_df, releases_df, reports_df, code_maps_df = read_tables(
        spark, input_dir, *table_names
    )
    # Pre-aggregate each feed once, up to the point where its default and optional rules diverge.
    story_counts_df = count_stories_by_window(
        count_daily_stories(get_market_stories(stories_df)), as_of
    )
    flows_df = (
        get_quarterly_flows(exports_df)
        .groupBy("cmdcode", "quarter_num", "reportercode")
        .agg(*sum_columns("netwgt", "records"))
    )
    flows_df, balance_df = checkpoint(flows_df), checkpoint(
        compute_supply_balance(reports_df, code_maps_df)
    )

    def compute_news_scores(smooth: bool) -> DataFrame:
        scores_df = score_windows(story_counts_df, smooth).filter(
            "commodity IS NOT NULL"
        )
        return assign_band(scores_df, col("score"), NEWS_BANDS).withColumn(
            "item", lit(as_of.isoformat())
        )

    def compute_trade_scores(pad_codes: bool) -> DataFrame:
        totals_df = checkpoint(
            aggregate_quarterly_totals(flows_df, releases_df, code_maps_df, pad_codes)
        )
        return score_quarters(totals_df, code_maps_df).selectExpr(
            "mapped_commodity_name AS commodity",
            "string(quarter_num) AS item",
            "availability_adjusted_score_normalized AS score",
            "status_color",
        )

    def compute_supply_scores(own_baseline: bool) -> DataFrame:
        latest_df = score_supply(balance_df, code_maps_df, own_baseline).filter(
            "month_num = 1"
        )
        return latest_df.withColumnsRenamed(
            {"mapped_commodity_name": "commodity", "sub_commodity": "item"}
        )

    score_fns = {
        "smooth": compute_news_scores,
        "pad_codes": compute_trade_scores,
        "own_baseline": compute_supply_scores,
    }
    changes_by_option = run_concurrently(
        spark,
        {
            option: partial(status_changes, option, score_fn)
            for option, score_fn in score_fns.items()
        },
    )
    return union_feeds(*changes_by_option.values())
