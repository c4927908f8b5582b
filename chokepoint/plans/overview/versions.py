"""Diff the curated datasets between refreshes. They have no primary keys, so full rows are compared."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    isnull,
    lit,
    pmod,
    shiftright,
    to_json,
    when,
    xxhash64,
)

from chokepoint.operators.cleaning import conform_to_schema, union_feeds
from chokepoint.plans.customs.tables import CUSTOMS_DETAIL, decode_lines
from chokepoint.plans.dimensions.crosswalk import CROSSWALK
from chokepoint.plans.events.tables import GEO_EVENTS_ARCHIVE, archived_events
from chokepoint.plans.freight.quotes import FREIGHT_HISTORY, freight_bars
from chokepoint.plans.news.tables import (
    MINING_NEWS,
    NEWS_FEED,
    combine_news,
    number_mining_news,
)
from chokepoint.plans.prices.history import (
    DIGITAL_PRICES,
    ENRICHED_PRICES,
    digital_bars,
    enrich_prices,
)
from chokepoint.plans.supply.changes import SUPPLY_DETAIL, detail_supply
from chokepoint.plans.supply.farm import AGRI_BALANCE, filed_reports
from chokepoint.session import checkpoint, run_concurrently, stage
from chokepoint.sources.datasets import Dataset
from chokepoint.sources.raw import landed_since, read_table
from chokepoint.sources.stored import StoredTable, resolve_output_dir

# Default load-time cutoff for the earlier version, used unless the caller passes an existing version or another cutoff.
EARLIER_VERSION_CUTOFF = datetime(2025, 6, 1)

# Datasets whose raw rows have a load timestamp, as (dataset, builder function, input table names).
_VERSIONED_DATASETS = (
    (
        SUPPLY_DETAIL,
        detail_supply,
        ("supply_reports", "code_maps", "commodity_crosswalk"),
    ),
    (CUSTOMS_DETAIL, decode_lines, ("customs_lines", "code_maps")),
    (ENRICHED_PRICES, enrich_prices, ("price_bars", "commodity_crosswalk")),
    (DIGITAL_PRICES, digital_bars, ("price_bars",)),
    (FREIGHT_HISTORY, freight_bars, ("freight_quotes",)),
    (NEWS_FEED, combine_news, ("news_stories",)),
    (MINING_NEWS, number_mining_news, ("news_stories",)),
    (GEO_EVENTS_ARCHIVE, archived_events, ("geo_events",)),
    (AGRI_BALANCE, filed_reports, ("supply_reports",)),
)

# Date columns used to bucket rows, where a dataset has them.
_DATE_COLUMNS = ("date", "report_date", "curr_date")

# Dates can be arbitrary strings, so they are hashed into this many buckets to bound the rows collected to the driver.
_NUM_DATE_BUCKETS = 1 << 14

# Rows on changed dates are read twice. Below this fraction of all rows they are checkpointed to save a scan. A
# checkpoint is several times larger than Parquet, so checkpointing more would take more space than the tables do.
_COPIED_SHARE = 0.25

# Mismatched row buckets are flagged in a 2^26-bit bitmap (8 MiB regardless of table size) with 2^4 words per page.
_BLOCK_BITS, _WORD_BITS = 26, 4


def compare_date_buckets(
    earlier: DataFrame, current: DataFrame, ignore_columns: Sequence[str] = ("id",)
) -> list[Row]:
    """Return `earlier_rows`, `current_rows` and a `differ` flag for each date bucket, using a single scan."""
    compared = current.drop(*ignore_columns)
    bucketed = _union_with_sign(earlier, current).withColumn(
        "_block", _date_bucket(compared)
    )
    return _compare_buckets(bucketed, _row_hash(compared, seed=0)).collect()


def diff_rows(
    earlier: DataFrame,
    current: DataFrame,
    ignore_columns: Sequence[str] = ("id",),
    dates: Sequence[Row] | None = None,
) -> DataFrame:
    """Return each distinct row whose count differs between two tables, with the number of copies `added` or `removed`.

    The comparison is null-safe and rounds doubles to six decimals. Checksums first prune unchanged dates, then
    unchanged rows on the remaining dates; only what is left is shuffled and compared in full. The tables are scanned
    twice, or three times if many rows fall on changed dates, so they should be materialized. Pass a precomputed
    `compare_date_buckets` result as `dates` to skip the first scan.
    """
    compared = current.drop(*ignore_columns)
    dates = (
        compare_date_buckets(earlier, current, ignore_columns)
        if dates is None
        else dates
    )
    changed_buckets = [bucket for bucket in dates if bucket.differ]
    signed = _union_with_sign(earlier, current).filter(
        _date_bucket(compared).isin([bucket["_block"] for bucket in changed_buckets])
    )
    if _row_count(changed_buckets) < _COPIED_SHARE * _row_count(dates):
        # A checkpoint preserves the scan's partitioning; staged files would be packed into fewer, larger tasks.
        signed = checkpoint(signed.drop(*ignore_columns))
    signed = _drop_equal_buckets(
        signed, _row_hash(compared, seed=1), _row_hash(compared, seed=0)
    )
    rounded_columns = {
        name: F.round(name, 6) for name, dtype in compared.dtypes if dtype == "double"
    }
    net_counts = (
        signed.withColumns(rounded_columns)
        .groupBy(compared.columns)
        .agg(F.sum("_sign").alias("_net"))
    )
    changes = net_counts.filter("_net != 0").selectExpr(
        "*", "greatest(_net, 0) AS added", "greatest(-_net, 0) AS removed"
    )
    return changes.drop("_net")


def write_version(
    spark: SparkSession,
    input_dir: str,
    version_dir: str,
    cutoff: datetime | None = None,
) -> str:
    """Build the datasets in `version_dir` from rows loaded before `cutoff` (all rows if unset) and return the path."""

    def read_input(name: str) -> DataFrame:
        df = read_table(spark, input_dir, name)
        if name == "commodity_crosswalk":
            return conform_to_schema(df, CROSSWALK.columns)
        return (
            df.filter(~landed_since(cutoff))
            if cutoff and "loaded_at" in df.columns
            else df
        )

    def write_dataset(dataset: Dataset, builder, table_names: Sequence[str]) -> None:
        dataset.publish(builder(*map(read_input, table_names)), version_dir)

    run_concurrently(
        spark,
        {spec[0].name: partial(write_dataset, *spec) for spec in _VERSIONED_DATASETS},
    )
    return version_dir


def compare_versions(
    spark: SparkSession, earlier_dir: str, current_dir: str, output_dir: str
) -> DataFrame:
    """Write each dataset's `diff_rows` between two directories to `<dataset>_changes` and return the row counts."""

    def diff_dataset(dataset: Dataset) -> DataFrame:
        earlier, current = (
            dataset.table(spark, version_dir).read()
            for version_dir in (earlier_dir, current_dir)
        )
        date_buckets = compare_date_buckets(earlier, current)
        changes = diff_rows(earlier, current, dates=date_buckets)
        table = StoredTable(
            spark, f"{output_dir}/{dataset.name}_changes", changes.schema
        )
        table.replace(changes)
        totals = table.read().selectExpr(
            *(
                f"coalesce(sum({column}), 0) AS {column}_rows"
                for column in ("added", "removed")
            )
        )
        return totals.select(
            lit(dataset.name).alias("dataset"),
            lit(sum(bucket.earlier_rows for bucket in date_buckets))
            .cast("bigint")
            .alias("earlier_rows"),
            lit(sum(bucket.current_rows for bucket in date_buckets))
            .cast("bigint")
            .alias("current_rows"),
            "*",
        )

    counts = run_concurrently(
        spark,
        {
            dataset.name: partial(diff_dataset, dataset)
            for dataset, *_ in _VERSIONED_DATASETS
        },
    )
    return union_feeds(*counts.values())


def dataset_version_diff(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    earlier_dir: str = "",
    current_dir: str = "",
    earlier_until: datetime = EARLIER_VERSION_CUTOFF,
) -> DataFrame:
    """Publish the rows that a refresh added to and removed from each curated dataset, and return their counts.

    Each version is the output directory of a refresh. A version that is not provided is built and written first: the
    earlier one from rows loaded before `earlier_until`, the current one from all rows.
    """
    resolved_dir = resolve_output_dir(spark, output_dir)
    earlier_dir = earlier_dir or write_version(
        spark, input_dir, f"{resolved_dir}/_versions/earlier", earlier_until
    )
    current_dir = current_dir or write_version(
        spark, input_dir, f"{resolved_dir}/_versions/current"
    )
    return compare_versions(spark, earlier_dir, current_dir, resolved_dir)


def _union_with_sign(earlier: DataFrame, current: DataFrame) -> DataFrame:
    return earlier.withColumn("_sign", lit(-1)).unionByName(
        current.withColumn("_sign", lit(1))
    )


def _date_bucket(df: DataFrame) -> Column:
    """Hash a row's date columns to a bucket ID. A table without date columns maps to a single bucket."""
    return pmod(
        xxhash64(lit(0), *(name for name in df.columns if name in _DATE_COLUMNS)),
        lit(_NUM_DATE_BUCKETS),
    )


def _row_count(buckets: Sequence[Row]) -> int:
    return sum(bucket.earlier_rows + bucket.current_rows for bucket in buckets)


def _row_hash(df: DataFrame, seed: int) -> Column:
    """Hash all columns together with their null flags, since `xxhash64` alone skips nulls."""
    values = (
        to_json(name) if dtype.startswith(("array", "struct")) else name
        for name, dtype in df.dtypes
    )
    return xxhash64(lit(seed), *values, *map(isnull, df.columns))


def _compare_buckets(df: DataFrame, checksum: Column) -> DataFrame:
    """Count each version's rows per `_block`, and set `differ` where the counts or `checksum` sums do not match."""
    counts = F.expr("count_if(_sign < 0) AS earlier_rows"), F.expr(
        "count_if(_sign > 0) AS current_rows"
    )
    # Sum the checksum in 32-bit halves to avoid overflow. A sum that still overflows is null and counts as a mismatch.
    halves = {"_high": "shiftright(_checksum, 32)", "_low": "(_checksum & 4294967295)"}
    sums = (
        F.expr(f"try_sum(_sign * {expr}) AS {name}") for name, expr in halves.items()
    )
    buckets = df.withColumn("_checksum", checksum).groupBy("_block").agg(*counts, *sums)
    is_equal = F.expr("earlier_rows = current_rows AND _high <=> 0 AND _low <=> 0")
    return buckets.withColumn("differ", ~is_equal).drop(*halves)


def _drop_equal_buckets(
    signed: DataFrame, bucket_hash: Column, checksum: Column
) -> DataFrame:
    """Bucket rows by hash and keep the buckets whose row count or `checksum` sum differs between versions.

    Only the aggregates are shuffled. Unchanged rows that share a bucket with a changed row are also kept.
    """
    bucketed = signed.withColumn(
        "_block", bucket_hash.bitwiseAND((1 << _BLOCK_BITS) - 1)
    )
    bucket_id = col("_block").cast("int")
    page_index = shiftright(bucket_id, _WORD_BITS + 6)
    word_index = shiftright(bucket_id, 6).bitwiseAND((1 << _WORD_BITS) - 1)
    bit_mask = F.expr("shiftleft(1L, int(_block & 63))")
    changed_buckets = _compare_buckets(bucketed, checksum).filter("differ")
    words = array(
        *(
            bit_or(when(word_index == i, bit_mask).otherwise(0))
            for i in range(1 << _WORD_BITS)
        )
    )
    bitmap = stage(
        changed_buckets.groupBy(page_index.alias("_page")).agg(words.alias("_words"))
    )
    joined = bucketed.join(broadcast(bitmap), page_index == col("_page"))
    return joined.filter(col("_words")[word_index].bitwiseAND(bit_mask) != 0).select(
        signed.columns
    )
