"""Helpers for reading corpus tables and assigning documents to folds.

documents   doc_id bigint, text string, lang string, source string, n_chars bigint
labels      doc_id bigint, quality int (1 good, 0 bad), for a subset of the documents
embeddings  vec_id bigint, embedding array<float>
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32


def read_corpus_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory at `<input_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`. Null IDs are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )
