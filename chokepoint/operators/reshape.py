"""Reshaping operators that expand rows within their existing partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    explode,
    explode_outer,
    inline,
    lit,
    map_from_entries,
    struct,
    when,
)


def unpivot_groups(
    df: DataFrame,
    ids: Sequence[str],
    groups: Mapping[str, Mapping[str, str]],
    group_column: str,
) -> DataFrame:
    """Unpivot multiple measures from wide to long format in one scan, keeping all-null groups.

    `groups` maps each value of `group_column` to a mapping of output measure to input column.
    """
    structs = [
        struct(
            lit(group).alias(group_column),
            *(col(source).alias(name) for name, source in measures.items())
        )
        for group, measures in groups.items()
    ]
    return df.select(*ids, inline(array(*structs)))


def fan_out(
    df: DataFrame,
    column: str,
    variants: Mapping[str, Sequence[str]],
    output: str | None = None,
) -> DataFrame:
    """Explode rows whose `column` is a key of `variants` into one row per variant label.

    The label is written to `output`, which defaults to `column`. All other rows keep their existing value.
    """
    output = output or column
    labels = array(col(output))
    for value, names in variants.items():
        labels = when(col(column) == value, lit(list(names))).otherwise(labels)
    return df.withColumn(output, explode(labels))


def cross_join_values(df: DataFrame, values_df: DataFrame) -> DataFrame:
    """Cross join `df` with the distinct non-null values of a single-column DataFrame, keeping its column name.

    The values are collected into one array and exploded per row without shuffling `df`, so the column must have
    inherently low cardinality, such as calendar periods.
    """
    (name,) = values_df.columns
    with_array_df = df.withColumn(name, values_df.agg(collect_set(name)).scalar())
    # With a plain explode, Spark would infer filters on the array and replan the subquery for each filter.
    return with_array_df.withColumn(name, explode_outer(name)).filter(
        col(name).isNotNull()
    )


def complete_grid(
    cells_df: DataFrame,
    entities_df: DataFrame,
    periods_df: DataFrame | None = None,
    fill: Mapping[str, float] | None = None,
) -> DataFrame:
    """Densify `cells_df` to one row per entity, or per entity and period, dropping rows outside that grid.

    `entities_df` holds distinct keys and `periods_df` one calendar column. Column names must match `cells_df`, which
    has at most one row per cell. Added rows have null measures unless `fill` provides defaults. Only existing cells
    are shuffled, collected into one map per entity, and the result is already partitioned for windows by entity.
    """
    keys = entities_df.columns
    if periods_df is None:
        grid_df = entities_df.join(cells_df, keys, "left")
    else:
        (period,) = periods_df.columns
        map_entry = struct(period, struct(cells_df.drop(*keys, period).columns))
        cell_maps_df = (
            cells_df.dropna(subset=period)
            .groupBy(keys)
            .agg(map_from_entries(collect_list(map_entry)).alias("_cells"))
        )
        expanded_df = cross_join_values(
            entities_df.join(cell_maps_df, keys, "left"), periods_df
        )
        grid_df = expanded_df.withColumn("_cell", col("_cells")[col(period)]).select(
            *keys, period, "_cell.*"
        )
    return grid_df.fillna(dict(fill)) if fill else grid_df
