"""Write streams to stored tables with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from chokepoint.sources.stored import StoredTable


def run_stream(
    df: DataFrame,
    table: StoredTable,
    write_fn: Callable[[DataFrame, str], object],
    every: str = "",
) -> None:
    """Pass each micro-batch and its label to `write_fn`, until caught up or at the `every` interval until stopped.

    On restart, Spark replays the unfinished batch with the same rows and label, and tables skip labels they have
    already committed. The streaming checkpoint is stored in the table's history directory, alongside those labels.
    """
    writer = df.writeStream.foreachBatch(
        lambda batch_df, batch_id: write_fn(batch_df, f"batch-{batch_id}")
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    writer.option(
        "checkpointLocation", f"{table.history}/stream"
    ).start().awaitTermination()


def merge_stream_into(
    df: DataFrame,
    table: StoredTable,
    merge_fn: Callable[[DataFrame], DataFrame],
    every: str = "",
) -> DataFrame:
    """Merge a stream into `table` using `merge_fn` and return the table's contents."""
    run_stream(
        df, table, lambda batch_df, label: table.merge(batch_df, merge_fn, label), every
    )
    return table.read()
