"""Operators that decode and classify values using lookup tables instead of hard-coded mappings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, length, lit, min_by, substr

from chokepoint.operators.joins import broadcast_if_small, is_small, prepare_join_side
from chokepoint.operators.reshape import cross_join_values


def get_map_entries(code_maps: DataFrame, *map_names: str) -> DataFrame:
    """Return the rows of the named maps. A small table is coalesced to one partition, so grouping needs no shuffle."""
    entries = code_maps.filter(col("map_name").isin(*map_names))
    return entries.coalesce(1) if is_small(code_maps) else entries


def get_code_map(code_maps: DataFrame, map_name: str) -> DataFrame:
    """Return one map as `code` and `label`, keeping the first entry per code so that joins never duplicate rows."""
    return (
        get_map_entries(code_maps, map_name)
        .groupBy("code")
        .agg(min_by("label", "entry_id").alias("label"))
    )


def get_distinct_values(
    df: DataFrame, output: str, extra_values: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct values of a single-column DataFrame and `extra_values` in a column named `output`."""
    if extra_values:
        df = df.union(
            df.sparkSession.range(1, numPartitions=1).select(
                explode(lit(list(extra_values)))
            )
        )
    return df.toDF(output).distinct()


def map_codes(
    df: DataFrame,
    code: Column,
    lookup: DataFrame,
    output: str,
    override: Column | None = None,
    default: Column | None = None,
) -> DataFrame:
    """Add `output` as the first non-null value among `override`, the code's label in `lookup`, and `default`."""
    entries = prepare_join_side(lookup.selectExpr("code AS _code", "label AS _label"))
    label_exprs = [
        expr for expr in (override, col("_label"), default) if expr is not None
    ]
    labelled = df.join(entries, code == col("_code"), "left")
    return labelled.withColumn(output, coalesce(*label_exprs)).drop("_code", "_label")


def classify(
    df: DataFrame,
    column: str,
    exact_rules: DataFrame,
    substring_rules: DataFrame,
    output: str,
) -> DataFrame:
    """Add `output` as the exact-match label, falling back to the first matching substring rule, then the text itself.

    `substring_rules` has `entry_id` (the rule order), `code` and `label`. Each distinct text is exploded into
    substrings of every rule code length, so matching is an equi-join regardless of the number of rules.
    """
    texts = df.select(col(column).alias("text")).distinct()
    substrings = (
        cross_join_values(texts, substring_rules.select(length("code").alias("length")))
        .filter("length <= length(text)")
        .withColumn("start", explode(F.expr("sequence(1, length(text) - length + 1)")))
        .select("text", substr("text", "start", "length").alias("code"))
    )
    matches = substrings.join(
        broadcast_if_small(substring_rules.select("entry_id", "code", "label")), "code"
    )
    rule_labels = matches.groupBy(col("text").alias(column)).agg(
        min_by("label", "entry_id").alias("_by_rule")
    )
    labelled = df.join(rule_labels, column, "left")
    return map_codes(
        labelled, col(column), exact_rules, output, default=coalesce("_by_rule", column)
    ).drop("_by_rule")
