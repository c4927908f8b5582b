"""Joins that handle skewed join keys.

A join side is broadcast only after its size has been checked. Otherwise both sides are shuffled directly from
their scans, which is the plan shape that lets adaptive query execution (AQE) split skewed partitions.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from chokepoint.operators.cleaning import union_feeds
from chokepoint.session import stage
from chokepoint.settings import BROADCAST_BYTES, TASK_ROWS
from chokepoint.sources.files import input_files

# Cache of decoded sizes, keyed by query plan and input file metadata.
_size_cache: dict[tuple, int] = {}
_MEASUREMENTS_KEPT = 1000


def is_small(df: DataFrame, limit: int = BROADCAST_BYTES) -> bool:
    """Check whether `df`, a filter, projection or aggregate of stored tables, is at most `limit` bytes once decoded.

    File sizes understate the decoded size when values repeat, so if the files fit the limit, the rows are measured too.
    """
    files, total_bytes = set(), 0
    for path, size, mtime in input_files(df):
        files.add((path, size, mtime))
        total_bytes += size
        if total_bytes > limit:
            return False
    return bool(files) and _measure_decoded_bytes(df, frozenset(files)) <= limit


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Hint a broadcast join if `df` is small, otherwise a sort-merge join, so Spark does not decide by file size."""
    return broadcast(df) if is_small(df, limit) else df.hint("merge")


def prepare_join_side(df: DataFrame) -> DataFrame:
    """Prepare a derived table for a fact join: broadcast it if its sources are small, else stage and measure it."""
    return broadcast(df) if is_small(df) else broadcast_if_small(stage(df))


def attach(
    facts: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a per-key summary back to the fact rows using null-safe key equality.

    This replaces a window partitioned by `keys` without sending all rows of a key to one task. The summary is
    staged first, so that its actual size determines whether the facts need a shuffle at all.
    """
    keyed_summary = stage(summary).withColumn("_key", struct(*keys)).drop(*keys)
    return facts.join(
        broadcast_if_small(keyed_summary), struct(*keys) == col("_key"), how
    ).drop("_key")


def find_unreferenced_dimension_rows(
    facts: DataFrame, entries: DataFrame, fact_key: str, entry_key: str
) -> DataFrame:
    """Return the dimension rows that no fact references. Only the facts' distinct keys are shuffled."""
    referenced_keys = facts.select(col(fact_key).alias("_used")).distinct()
    return entries.join(referenced_keys, col(entry_key) == col("_used"), "left_anti")


def link_dimension(
    facts: DataFrame,
    entries: DataFrame,
    fact_key: str,
    entry_key: str,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Return the full outer join of facts with a dimension that may have duplicate keys.

    Spark can neither broadcast a full outer join nor split its skewed keys, so this unions a left join with the
    unmatched dimension rows. To find those more cheaply, pass a table with the same keys as `facts` in `keys_from`.
    `facts` and `entries` must not share any column names.
    """
    joined = facts.join(
        broadcast_if_small(entries), col(fact_key) == col(entry_key), "left"
    )
    return union_feeds(
        joined,
        find_unreferenced_dimension_rows(
            keys_from or facts, entries, fact_key, entry_key
        ),
    )


def pair_feeds(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Return the full outer join of two large tables that may both have heavily skewed keys.

    AQE sees the size of each side but not the size of the output. Rows are therefore counted per key on both sides, and
    each key is salted into a grid of tiles of about `task_rows` output rows, distributed over a fixed number of tasks.
    """
    tagged_keys = union_feeds(
        left.selectExpr(f"{left_key} AS _key", "1 AS _left"),
        right.selectExpr(f"{right_key} AS _key", "1 AS _right"),
    )
    counts = (
        tagged_keys.groupBy("_key")
        .agg(F.sum("_left").alias("_left"), F.sum("_right").alias("_right"))
        .dropna()
    )

    def count_salts(count_col: str, other_count_col: str) -> Column:
        return ceil(
            col(count_col)
            / greatest(task_rows / col(other_count_col), lit(math.sqrt(task_rows)))
        )

    grids = counts.select(
        "_key",
        count_salts("_left", "_right").alias("_rows"),
        count_salts("_right", "_left").alias("_columns"),
    )
    grids = broadcast_if_small(stage(grids))
    n_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def salt_and_replicate(
        df: DataFrame, key: str, salt_col: str, other_salt_col: str, tile_col: str
    ) -> DataFrame:
        # Salt by row id to spread even duplicate rows. Sort first so that a retried task assigns the same ids.
        sorted_df = df.sortWithinPartitions(xxhash64(*df.columns))
        row_id_hash = xxhash64("_lot")
        return (
            sorted_df.withColumn("_lot", monotonically_increasing_id())
            .join(grids, col(key) == col("_key"), "left")
            # An unmatched row gets its own non-positive salt, which never matches a salt on the other side.
            .withColumn(
                salt_col,
                coalesce(
                    pmod(row_id_hash, salt_col) + 1, -shiftrightunsigned(row_id_hash, 1)
                ),
            )
            .withColumn(
                other_salt_col,
                explode(sequence(lit(1), coalesce(other_salt_col, lit(1)))),
            )
            .select(
                *df.columns,
                struct(col(key).alias("key"), "_rows", "_columns").alias(tile_col),
            )
            .repartition(n_partitions, tile_col)
        )

    left = salt_and_replicate(left, left_key, "_rows", "_columns", "_left")
    right = salt_and_replicate(right, right_key, "_columns", "_rows", "_right")
    joined = left.join(right, col("_left") == col("_right"), "full")
    # A salt bucket can be empty by chance. Drop the rows replicated to it rather than report them as unmatched.
    return joined.filter(
        "_left = _right OR least(_left._rows, _right._columns) <= 0"
    ).drop("_left", "_right")


def _measure_decoded_bytes(df: DataFrame, files: frozenset) -> int:
    cache_key = df.semanticHash(), files
    if (size := _size_cache.get(cache_key)) is None:
        size = (
            df.selectExpr(
                f"sum(octet_length(string(struct(*))) + {8 * len(df.columns)})"
            ).collect()[0][0]
            or 0
        )
        if len(_size_cache) >= _MEASUREMENTS_KEPT:
            _size_cache.clear()
        _size_cache[cache_key] = size
    return size
