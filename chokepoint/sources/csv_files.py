"""Read CSV uploads as string columns, mapped by position."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType


def read_positional_csv(
    spark: SparkSession,
    path: str,
    column_names: Sequence[str],
    *,
    header: bool = True,
    delimiter: str = ",",
    multiline: bool = True,
) -> DataFrame:
    """Read CSV files as string columns named `column_names`, ignoring header names. Empty fields become null.

    With `multiline`, fields may contain line breaks and each file is read by a single task. Disable it for files
    without embedded line breaks so Spark can split large files. In files with CRLF line endings, Spark also
    normalizes CRLF to LF inside fields; all other text is preserved.
    """
    schema = StructType([StructField(name, StringType()) for name in column_names])
    return spark.read.schema(schema).csv(
        path,
        sep=delimiter,
        quote='"',
        escape='"',
        header=header,
        multiLine=multiline,
        mode="PERMISSIVE",
    )
