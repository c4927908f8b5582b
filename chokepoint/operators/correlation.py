"""Tiled correlation matrix computation that avoids shuffling pairs of observations."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from chokepoint.session import checkpoint


def correlation_matrix(
    df: DataFrame,
    name_col: str,
    period_col: str,
    value_col: str,
    min_periods: int,
    block_size: int = 256,
) -> DataFrame:
    """Compute the Pearson `correlation` of each pair of series (`name_a`, `name_b`) over their overlapping `periods`.

    `df` must have one non-null value per `name_col` (a string) and `period_col`. Pairs with fewer than `min_periods`
    overlapping periods are omitted, and the coefficient is null if either series is constant over the overlap.
    Series are hashed into blocks of up to about `block_size`, and each task correlates two blocks, so its memory is
    bounded by the block size times the number of periods.
    """
    series = checkpoint(
        df.select(name_col, period_col, value_col).toDF("name", "period", "value")
    )
    blocks_for_parallelism = math.isqrt(
        2 * df.sparkSession.sparkContext.defaultParallelism
    )
    n_blocks = max(
        blocks_for_parallelism,
        math.ceil(series.select("name").distinct().count() / block_size),
    )
    tiles = (
        series.withColumn("block", pmod(xxhash64("name"), n_blocks))
        .withColumn("partner", explode(sequence(lit(0), lit(n_blocks - 1))))
        .withColumn(
            "tile", least("block", "partner") * n_blocks + greatest("block", "partner")
        )
    )
    output_schema = "name_a string, name_b string, periods bigint, correlation double"
    return tiles.groupBy("tile").applyInArrow(
        _make_tile_correlator(min_periods), output_schema
    )


def _make_tile_correlator(min_periods: int) -> Callable[[pa.Table], pa.Table]:
    """Build the per-tile function as a closure, so that executors do not need to import this package."""

    def mean_center(values: np.ndarray, overlap: np.ndarray) -> np.ndarray:
        """Subtract the mean over the periods selected by each row of `overlap`. A constant series becomes all zeros."""
        values = np.broadcast_to(values, overlap.shape)
        row_max = values.max(axis=1, keepdims=True, where=overlap, initial=-np.inf)
        row_min = values.min(axis=1, keepdims=True, where=overlap, initial=np.inf)
        return np.where(
            overlap & (row_max > row_min),
            values - values.mean(axis=1, keepdims=True, where=overlap),
            0,
        )

    def compute_pearson(
        series: np.ndarray, other_series: np.ndarray, overlap: np.ndarray
    ) -> pa.Array:
        """Return the Pearson correlation of `series` with each row of `other_series`."""
        x = mean_center(series, overlap)
        y = mean_center(other_series, overlap)
        scale = np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
        return pa.array(
            np.clip((x * y).sum(axis=1) / np.where(scale > 0, scale, 1), -1, 1),
            mask=scale == 0,
        )

    def correlate_tile(tile: pa.Table) -> pa.Table:
        names, first_idx, row_idx = np.unique(
            tile["name"].to_numpy(), return_index=True, return_inverse=True
        )
        periods, col_idx = np.unique(tile["period"].to_numpy(), return_inverse=True)
        values = np.full((len(names), len(periods)), np.nan)
        values[row_idx, col_idx] = tile["value"].to_numpy()
        has_value = ~np.isnan(values)
        blocks = tile["block"].to_numpy()[first_idx]
        partner_blocks = tile["partner"].to_numpy()[first_idx]
        pairs = []
        for index, name in enumerate(names):
            overlap = has_value & has_value[index]
            pair_mask = (
                (names > name)
                & (blocks == partner_blocks[index])
                & (overlap.sum(axis=1) >= min_periods)
            )
            columns = {
                "name_a": pa.repeat(name, pair_mask.sum()),
                "name_b": pa.array(names[pair_mask], pa.string()),
                "periods": overlap[pair_mask].sum(axis=1),
                "correlation": compute_pearson(
                    values[index], values[pair_mask], overlap[pair_mask]
                ),
            }
            pairs.append(pa.table(columns))
        return pa.concat_tables(pairs).combine_chunks()

    return correlate_tile
