"""The two scheduled entry points, which rebuild all score tables and all curated datasets.

A refresh writes a marker file for each completed table. If an interrupted run is restarted with the same input files
and options, it skips those tables. After a completed run, or when the inputs change, the next run is a full rebuild.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from chokepoint.operators.cleaning import union_feeds
from chokepoint.plans.commentary import notes
from chokepoint.plans.customs.score import IMPORT_SCORE, import_score
from chokepoint.plans.customs.tables import CUSTOMS_DETAIL, customs_detail
from chokepoint.plans.dimensions.crosswalk import CROSSWALK, store_crosswalk
from chokepoint.plans.events.tables import GEO_EVENTS_ARCHIVE, geo_events_archive
from chokepoint.plans.freight.quotes import FREIGHT_HISTORY, freight_history
from chokepoint.plans.freight.score import SHIPPING_SCORE, shipping_score
from chokepoint.plans.news.score import (
    MINING_NEWS_SCORE,
    NEWS_SCORE,
    mining_news_score,
    news_score,
)
from chokepoint.plans.news.tables import MINING_NEWS, NEWS_FEED, mining_news, news_feed
from chokepoint.plans.prices import forecasts
from chokepoint.plans.prices.history import (
    DIGITAL_PRICES,
    ENRICHED_PRICES,
    digital_prices,
    enriched_prices,
)
from chokepoint.plans.prices.score import (
    DIGITAL_PRICE_SCORE,
    PRICE_SCORE,
    digital_price_score,
    price_score,
)
from chokepoint.plans.supply.changes import SUPPLY_DETAIL, supply_detail
from chokepoint.plans.supply.farm import AGRI_BALANCE, agri_balance
from chokepoint.plans.supply.score import SUPPLY_SCORE, supply_score
from chokepoint.plans.trade.score import EXPORT_SCORE, export_score
from chokepoint.plans.trade.tables import (
    EXPORT_DETAIL,
    TRADE_AVAILABILITY,
    export_detail,
    trade_availability,
)
from chokepoint.session import run_concurrently
from chokepoint.settings import AS_OF
from chokepoint.sources.datasets import Dataset
from chokepoint.sources.files import find, touch
from chokepoint.sources.raw import fingerprint_raw_tables
from chokepoint.sources.stored import resolve_output_dir

_COMPLETION_MARKER = "_complete"


@dataclass(frozen=True)
class Step:
    """A refresh step: a dataset, the job that writes it, and extra keyword arguments for that job."""

    dataset: Dataset
    job: Callable[..., DataFrame]
    options: Mapping[str, object] = field(default_factory=dict)


class Refresh:
    """A resumable run over an input and an output directory. Runs with a different `variant` do not share progress."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        input_dir: str,
        output_dir: str | None,
        variant: str = "all",
    ):
        self.spark = spark
        self.input_dir = input_dir
        self.output_dir = resolve_output_dir(spark, output_dir)
        runs_dir = f"{self.output_dir}/_runs/{name}"
        run_key = f"{variant}.{fingerprint_raw_tables(spark, input_dir)}"
        latest_run_dir = max(find(spark, runs_dir, "*"), default=f"{runs_dir}/0")
        latest_run_number, _, latest_run_key = latest_run_dir.rpartition("/")[
            2
        ].partition(".")
        resumable = latest_run_key == run_key and not find(
            spark, latest_run_dir, _COMPLETION_MARKER
        )
        self._progress = (
            latest_run_dir
            if resumable
            else f"{runs_dir}/{int(latest_run_number) + 1:08d}.{run_key}"
        )

    def build(self, steps: Sequence[Step]) -> dict[str, DataFrame]:
        """Run independent steps concurrently and return the stored tables keyed by dataset name."""
        touch(self.spark, f"{self._progress}/_started")
        return run_concurrently(
            self.spark,
            {step.dataset.name: partial(self._build, step) for step in steps},
        )

    def complete(self) -> None:
        """Mark this run as complete, so that the next one rebuilds everything."""
        touch(self.spark, f"{self._progress}/{_COMPLETION_MARKER}")

    def _build(self, step: Step) -> DataFrame:
        if find(self.spark, self._progress, step.dataset.name):
            return step.dataset.table(self.spark, self.output_dir).read()
        stored_df = step.job(
            self.spark, self.input_dir, self.output_dir, **step.options
        )
        touch(self.spark, f"{self._progress}/{step.dataset.name}")
        return stored_df


def score_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Recompute and store all eight score tables for `as_of`, and return row counts per dataset and status."""
    as_of_options = {"as_of": as_of}
    refresh = Refresh(spark, "scores", input_dir, output_dir, as_of.isoformat())
    tables = refresh.build(
        [
            Step(PRICE_SCORE, price_score),
            Step(DIGITAL_PRICE_SCORE, digital_price_score),
            Step(NEWS_SCORE, news_score, as_of_options),
            Step(MINING_NEWS_SCORE, mining_news_score, as_of_options),
            Step(SHIPPING_SCORE, shipping_score, as_of_options),
            Step(IMPORT_SCORE, import_score),
            Step(EXPORT_SCORE, export_score),
            Step(SUPPLY_SCORE, supply_score),
        ]
    )
    refresh.complete()
    all_scores = union_feeds(
        *(table.withColumn("dataset", lit(name)) for name, table in tables.items())
    )
    return all_scores.groupBy("dataset", "status_color").agg(
        count("*").alias("row_count")
    )


def dataset_refresh(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild and store the curated datasets from the raw tables, and return their row and column counts."""
    refresh = Refresh(spark, "datasets", input_dir, output_dir)
    tables = refresh.build(
        [
            Step(CROSSWALK, store_crosswalk),
            Step(notes.FREIGHT_SUMMARIES, notes.freight_summaries),
        ]
    )
    crosswalk_options = {"crosswalk": tables.pop(CROSSWALK.name)}
    tables |= refresh.build(
        [
            Step(SUPPLY_DETAIL, supply_detail, crosswalk_options),
            Step(EXPORT_DETAIL, export_detail, crosswalk_options),
            Step(ENRICHED_PRICES, enriched_prices, crosswalk_options),
            Step(CUSTOMS_DETAIL, customs_detail),
            Step(NEWS_FEED, news_feed),
            Step(MINING_NEWS, mining_news),
            Step(DIGITAL_PRICES, digital_prices),
            Step(FREIGHT_HISTORY, freight_history),
            Step(forecasts.PRICE_FORECASTS, forecasts.price_forecasts),
            Step(forecasts.DIGITAL_FORECASTS, forecasts.digital_forecasts),
            Step(forecasts.FREIGHT_FORECASTS, forecasts.freight_forecasts),
            Step(
                notes.FREIGHT_OUTLOOK,
                notes.freight_outlook,
                {"summaries": tables[notes.FREIGHT_SUMMARIES.name]},
            ),
            Step(notes.COMMODITY_SUMMARIES, notes.commodity_summaries),
            Step(notes.DIGITAL_SUMMARIES, notes.digital_summaries),
            Step(notes.AGRI_OUTLOOK, notes.agri_outlook),
            Step(GEO_EVENTS_ARCHIVE, geo_events_archive),
            Step(TRADE_AVAILABILITY, trade_availability),
            Step(AGRI_BALANCE, agri_balance),
        ]
    )
    refresh.complete()
    table_stats = (
        table.selectExpr(
            f"'{name}' AS dataset",
            "count(*) AS row_count",
            f"{len(table.columns)}L AS column_count",
        )
        for name, table in tables.items()
    )
    return union_feeds(*table_stats)
