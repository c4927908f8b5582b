"""News risk scores: a commodity is at risk when its bad-news share is high and rising and its news volume is high."""

from datetime import date, timedelta
from operator import ge, gt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    desc_nulls_last,
    explode,
    expr,
    greatest,
    least,
    lit,
    ln,
    sequence,
    signum,
    sqrt,
    try_divide,
    when,
)

from chokepoint.operators.joins import link_dimension
from chokepoint.operators.scoring import (
    GREEN,
    RED,
    RED_NODE,
    YELLOW,
    Bands,
    assign_band,
)
from chokepoint.operators.series import compare_windows
from chokepoint.plans.dimensions.crosswalk import JOIN_COLUMNS, read_crosswalk
from chokepoint.plans.news.stories import (
    count_daily_stories,
    get_market_stories,
    get_mining_stories,
    get_stories_with_commodity,
)
from chokepoint.session import checkpoint
from chokepoint.settings import AS_OF
from chokepoint.sources.datasets import Dataset
from chokepoint.sources.raw import read_table

WINDOW_DAYS = 30

# Weights of the score components: bad-news share, increase in that share, and news volume.
SHARE_WEIGHT = 0.6
TREND_WEIGHT = 0.2
VOLUME_WEIGHT = 0.2

NEWS_BANDS = Bands(
    [(RED_NODE, gt, 80), (RED, ge, 60), (YELLOW, ge, 30)],
    otherwise=GREEN,
    on_null=GREEN,
)

_SCORE_COLUMNS = """commodity string, last_30_days_total bigint, last_30_days_bad_news bigint,
    last_30_days_bad_percent double, prior_30_days_total bigint, prior_30_days_bad_news bigint,
    prior_30_days_bad_percent double, bad_news_percent_change double, news_frequency_factor double, score double"""

MINING_NEWS_SCORE = Dataset("mining_news_score", _SCORE_COLUMNS)
NEWS_SCORE = Dataset(
    "news_score",
    f"""{_SCORE_COLUMNS}, status_color string, sub_commodity string, mapped_commodity_name string,
    hs_name string, hs_code bigint, news_commodity string""",
)


def score_counts(counts: DataFrame, smooth: bool = False) -> DataFrame:
    """Add the unrounded `score` and its components, given both windows' counts and `busiest` (the max `last_total`).

    Scores based on few stories are damped. By default only the highest-volume commodities are undamped; if `smooth`,
    damping decreases gradually as the count approaches that maximum. The score is null where the formula is undefined.
    """
    last_total, last_bad, prior_total, prior_bad, max_total = (
        col(name).cast("double")
        for name in ("last_total", "last_bad", "prior_total", "prior_bad", "busiest")
    )
    # Cross-multiply to divide only once, so floating-point error does not shift exact rounding ties.
    share_change = try_divide(
        (last_bad * prior_total - prior_bad * last_total) * 100, prior_bad * last_total
    )
    if smooth:
        volume_factor = coalesce(
            try_divide(greatest(last_total - 3, lit(0)), max_total - 3), lit(0)
        )
    else:
        volume_factor = expr(
            "if(busiest IN (3, 4), NULL, (last_total - 3) DIV (busiest - 3))"
        )
    confidence = when(volume_factor >= 0, 0.6 + 0.4 * sqrt(volume_factor))
    components = counts.withColumns(
        {
            "last_percent": _percent(last_bad, last_total),
            "prior_percent": _percent(prior_bad, prior_total),
            "change": when(prior_bad == 0, signum(last_bad) * 100)
            .when(last_bad == 0, -100)
            .otherwise(share_change),
            "frequency": 0.1 + 0.9 * try_divide(ln(last_total + 1), ln(max_total + 1)),
            "damping": when(last_total == 1, 0.3)
            .when(last_total == 2, 0.5)
            .otherwise(confidence),
        }
    )
    undamped_score = (
        SHARE_WEIGHT * col("last_percent")
        + TREND_WEIGHT * greatest("change", lit(0))
        + VOLUME_WEIGHT * 100 * col("frequency")
    )
    return components.withColumn("score", undamped_score * col("damping"))


def count_stories_by_window(
    days: DataFrame, as_of: date = AS_OF, bounded: bool = False
) -> DataFrame:
    """Sum the output of `count_daily_stories` per commodity over the last and prior 30-day windows.

    Null commodities are not treated as a single key, so their two windows remain separate rows. If `bounded`,
    ignore stories dated after `as_of`.
    """
    null_commodity_key = when(
        col("commodity").isNull(), col("day") >= as_of - timedelta(WINDOW_DAYS)
    )
    keys = ["commodity", null_commodity_key.alias("unnamed_window")]
    measures = {
        "total": lambda in_window: F.sum(when(in_window, col("total")).otherwise(0)),
        "bad": lambda in_window: F.sum(when(in_window, col("bad_news")).otherwise(0)),
    }
    return checkpoint(
        compare_windows(
            days, keys, "day", as_of, WINDOW_DAYS, measures, bounded=bounded
        )
    )


def score_windows(counts: DataFrame, smooth: bool = False) -> DataFrame:
    """Compute the rounded score for each row returned by `count_stories_by_window`."""
    counts = counts.withColumn("busiest", counts.agg(F.max("last_total")).scalar())
    return score_counts(counts, smooth).selectExpr(
        "commodity",
        "last_total AS last_30_days_total",
        "last_bad AS last_30_days_bad_news",
        "round(last_percent, 1) AS last_30_days_bad_percent",
        "prior_total AS prior_30_days_total",
        "prior_bad AS prior_30_days_bad_news",
        "round(prior_percent, 1) AS prior_30_days_bad_percent",
        "round(change, 1) AS bad_news_percent_change",
        "round(frequency, 2) AS news_frequency_factor",
        "round(score, 1) AS score",
    )


def score_stories(
    stories: DataFrame, as_of: date = AS_OF, smooth: bool = False, bounded: bool = False
) -> DataFrame:
    """Compute the rounded score for each commodity with stories in the last or prior 30-day window."""
    per_story_counts = stories.withColumns(
        {"total": lit(1), "bad_news": col("bad").cast("int")}
    )
    return score_windows(
        count_stories_by_window(per_story_counts, as_of, bounded), smooth
    )


def join_scores_to_crosswalk(
    scores: DataFrame, crosswalk: DataFrame, bands: Bands = NEWS_BANDS
) -> DataFrame:
    """Assign bands to the scores and full outer join them to the crosswalk."""
    entries = crosswalk.select(*JOIN_COLUMNS, "news_commodity")
    return link_dimension(
        assign_band(scores, col("score"), bands), entries, "commodity", "news_commodity"
    )


def score_news(
    news_stories: DataFrame,
    crosswalk: DataFrame,
    as_of: date = AS_OF,
    smooth: bool = False,
    bands: Bands = NEWS_BANDS,
) -> DataFrame:
    """Compute the news score from the raw historic and recent feeds."""
    return join_scores_to_crosswalk(
        score_stories(get_market_stories(news_stories), as_of, smooth), crosswalk, bands
    )


def backtest_news_score(
    news_stories: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute the unrounded score for each `as_of` date in a range, using only stories dated on or before it.

    Stories are pre-aggregated to daily counts. Only those counts are exploded to the `as_of` dates whose windows
    include them, in the same task that sums them, so the exploded rows are not shuffled.
    """
    lookback_days = 2 * WINDOW_DAYS
    stories = get_stories_with_commodity(news_stories).filter(
        col("day").between(start_date - timedelta(lookback_days), end_date)
    )
    as_of_dates = sequence(
        greatest("day", lit(start_date)),
        least(date_add("day", lookback_days), lit(end_date)),
    )
    in_last_window = datediff("as_of", "day") <= WINDOW_DAYS
    sum_exprs = [
        F.sum(when(in_window, col(count_col)).otherwise(0)).alias(f"{window}_{measure}")
        for window, in_window in {
            "last": in_last_window,
            "prior": ~in_last_window,
        }.items()
        for measure, count_col in {"total": "total", "bad": "bad_news"}.items()
    ]
    exploded_counts = (
        count_daily_stories(stories)
        .repartition("commodity")
        .withColumn("as_of", explode(as_of_dates))
    )
    counts = exploded_counts.groupBy("as_of", "commodity").agg(*sum_exprs)
    scores = score_counts(
        counts.withColumn(
            "busiest", F.max("last_total").over(Window.partitionBy("as_of"))
        )
    )
    return assign_band(
        scores.select(*counts.columns, "score"), F.round("score", 1), NEWS_BANDS
    )


def news_score(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    smooth: bool = False,
) -> DataFrame:
    """Score and band each commodity by the share, trend and volume of its bad news."""
    scores = score_news(
        read_table(spark, input_dir, "news_stories"),
        read_crosswalk(spark, input_dir),
        as_of,
        smooth,
    )
    return NEWS_SCORE.publish(scores, output_dir)


def mining_news_score(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Score each mined commodity by its bad news, highest score first and without bands."""
    scores = score_stories(
        get_mining_stories(read_table(spark, input_dir, "news_stories")), as_of
    )
    return MINING_NEWS_SCORE.publish(scores, output_dir).orderBy(
        desc_nulls_last("score"), "commodity"
    )


def news_score_backtest(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF, days: int = 365
) -> DataFrame:
    """Backtest the news score over the last `days` days to evaluate its band thresholds."""
    return backtest_news_score(
        read_table(spark, input_dir, "news_stories"), as_of - timedelta(days - 1), as_of
    )


def _percent(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator * 100, denominator), lit(0.0))
