"""Two-stage sketch aggregation, so that no single task merges a sketch from every input partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, spark_partition_id


def build_partial_sketches(
    df: DataFrame, keys: Sequence[str], sketch: Column, num_salts: int = 256
) -> DataFrame:
    """Return up to `num_salts` rows per key, each with a partial `sketch` and its exact row count (`records`).

    Keys are salted by input partition ID. The caller merges the partial results in a second aggregation.
    """
    salt = (spark_partition_id() % num_salts).alias("_share")
    return (
        df.groupBy(*keys, salt)
        .agg(sketch.alias("sketch"), count("*").alias("records"))
        .drop("_share")
    )
