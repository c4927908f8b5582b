"""Cross-feed summary tables: a monthly commodity panel and a profile of each origin country."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_distinct,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    split,
    trunc,
)

from chokepoint.functions.dates import COMPACT_MONTH
from chokepoint.functions.names import apply_aliases
from chokepoint.functions.numbers import sum_columns
from chokepoint.operators.cleaning import with_non_null_column, union_feeds
from chokepoint.operators.joins import attach
from chokepoint.operators.lookups import get_code_map, map_codes
from chokepoint.plans.commentary.notes import (
    get_agri_notes,
    get_commodity_notes,
    get_digital_notes,
)
from chokepoint.plans.customs.lines import (
    aggregate_monthly_quantities,
    get_positive_imports,
    with_country,
)
from chokepoint.plans.events.tables import get_dated_events
from chokepoint.plans.news.stories import is_bad_news
from chokepoint.plans.news.tables import conform_news
from chokepoint.plans.overview.board import BOARD_ALIASES
from chokepoint.plans.prices.score import score_prices
from chokepoint.plans.supply.score import compute_supply_balance, map_balance_names
from chokepoint.plans.trade.flows import filter_bilateral_flows, with_commodity
from chokepoint.session import checkpoint
from chokepoint.settings import AS_OF
from chokepoint.sources.datasets import COUNTRY, Dataset
from chokepoint.sources.raw import RawTables, read_table

COMMODITY_MONTH_PANEL = Dataset(
    "commodity_month_panel",
    """commodity string, month_start date, sector string, mean_price_score double, stories bigint, bad_stories bigint,
    import_quantity double, export_netwgt double, total_supply double""",
)
ORIGIN_COUNTRY_PROFILE = Dataset(
    "origin_country_profile",
    """origin_country string, country string, commodities bigint, top_commodity string, top_share double,
    events bigint, stories bigint, bad_stories bigint, notes bigint""",
    roles={"origin_country": COUNTRY, "country": COUNTRY},
)


def build_panel(read_raw: RawTables) -> DataFrame:
    """Return one row per commodity and month in any feed, using a union and one aggregation instead of joins."""
    code_maps = read_raw("code_maps")
    name_col = "mapped_commodity_name"

    def select_measure(
        df: DataFrame, commodity_col: str, date_col: str | Column, measure: str | Column
    ) -> DataFrame:
        dated_df = with_non_null_column(df, "month_start", trunc(date_col, "month"))
        return dated_df.select(
            apply_aliases(col(commodity_col), BOARD_ALIASES).alias("commodity"),
            "month_start",
            measure,
        )

    exports = (
        with_commodity(filter_bilateral_flows(read_raw("trade_exports")), code_maps)
        .groupBy("commodity", "period")
        .agg(*sum_columns("netwgt"))
    )
    measures = union_feeds(
        select_measure(
            score_prices(read_raw("price_bars"), code_maps),
            name_col,
            "parsed_date",
            "score",
        ),
        select_measure(
            conform_news(read_raw("news_stories")),
            "commodity",
            "date",
            is_bad_news().alias("bad"),
        ),
        select_measure(
            aggregate_monthly_quantities(read_raw("customs_lines"), code_maps),
            "commodity",
            "report_date",
            "quantity",
        ),
        select_measure(
            exports, "commodity", COMPACT_MONTH.read(col("period")), "netwgt"
        ),
        select_measure(
            map_balance_names(
                compute_supply_balance(read_raw("supply_reports"), code_maps), code_maps
            ),
            name_col,
            "report_date",
            "total_supply",
        ),
    )
    monthly_metrics = (
        measures.filter("commodity != ''")
        .groupBy("commodity", "month_start")
        .agg(
            avg("score").alias("mean_price_score"),
            count("bad").alias("stories"),
            count_if("bad").alias("bad_stories"),
            F.sum("quantity").alias("import_quantity"),
            F.sum("netwgt").alias("export_netwgt"),
            F.sum("total_supply").alias("total_supply"),
        )
    )
    return map_codes(
        monthly_metrics, col("commodity"), get_code_map(code_maps, "domain"), "sector"
    )


def profile_origins(
    read_raw: RawTables, as_of: date = AS_OF, months: int = 12, days: int = 30
) -> DataFrame:
    """Profile each origin country with imports in the last `months` months.

    Each row has the commodity for which the country's import share is highest, plus its event, story and note
    counts for the last `days` days.
    """
    code_maps = read_raw("code_maps")
    first_month = add_months(trunc(lit(as_of), "month"), 1 - months)
    import_lines = get_positive_imports(read_raw("customs_lines"), code_maps).filter(
        col("report_date").between(first_month, as_of)
    )
    totals = checkpoint(
        import_lines.groupBy("commodity", "origin_country").agg(
            *sum_columns("quantity")
        )
    )
    shares = attach(
        totals,
        totals.groupBy("commodity").agg(F.sum("quantity").alias("overall")),
        ["commodity"],
    )
    top_import = expr("min(struct(-quantity / overall AS negated, commodity))")
    origins = (
        shares.filter("origin_country != ''")
        .groupBy("origin_country")
        .agg(
            count("*").alias("commodities"),
            top_import["commodity"].alias("top_commodity"),
            (-top_import["negated"]).alias("top_share"),
        )
    )

    def filter_recent(df: DataFrame, date_col: str) -> DataFrame:
        return df.filter(col(date_col).between(as_of - timedelta(days), as_of))

    events_by_country = filter_recent(
        get_dated_events(read_raw("geo_events")), "day"
    ).groupBy(col("location_country").alias("origin_country"))
    notes = read_raw("market_notes")
    notes = union_feeds(
        filter_recent(
            union_feeds(get_commodity_notes(notes), get_digital_notes(notes)),
            "forecast_extracted",
        ),
        filter_recent(get_agri_notes(notes), "date"),
    )
    mentions = union_feeds(
        filter_recent(conform_news(read_raw("news_stories")), "date").select(
            "country", is_bad_news().alias("bad")
        ),
        notes.select(
            explode(array_distinct(split("countries", "; "))).alias("country")
        ),
    )
    mentions = mentions.groupBy("country").agg(
        count("bad").alias("stories"),
        count_if("bad").alias("bad_stories"),
        count_if(isnull("bad")).alias("notes"),
    )
    return (
        with_country(origins, code_maps)
        .join(
            events_by_country.agg(count("*").alias("events")), "origin_country", "left"
        )
        .join(mentions, "country", "left")
        .fillna(0, ["events", "stories", "bad_stories", "notes"])
    )


def commodity_month_panel(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish monthly price, news, import, export and supply metrics per commodity for trend analysis and modeling."""
    return COMMODITY_MONTH_PANEL.publish(
        build_panel(partial(read_table, spark, input_dir)), output_dir
    )


def origin_country_profile(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Publish import dependence per origin country, with counts of recent events, negative news and commentary."""
    return ORIGIN_COUNTRY_PROFILE.publish(
        profile_origins(partial(read_table, spark, input_dir), as_of), output_dir
    )
