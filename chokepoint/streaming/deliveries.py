"""Incremental loading of unprocessed raw files for batch jobs.

Spark's file source tracks the files ingested into a table, so each is processed exactly once, regardless of arrival
order or the load timestamps of its rows. The load timestamp is only used to split new data into sub-batches.
"""

from collections.abc import Callable, Iterable
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame

from chokepoint.sources.raw import landed_since
from chokepoint.sources.stored import StoredTable
from chokepoint.streaming.runner import run_stream


def process_batches_by_cutoff(
    df: DataFrame,
    table: StoredTable,
    cutoffs: Iterable[datetime],
    write_fn: Callable[[DataFrame, str], object],
) -> None:
    """Split each micro-batch at the load time `cutoffs` and pass each sub-batch to `write_fn` with its label.

    Retry an interrupted run with the same cutoffs, because the labels are derived from them.
    """

    def split_and_write(batch_df: DataFrame, label: str) -> None:
        for start, end in pairwise([None, *sorted(set(cutoffs)), None]):
            sub_batch_df = batch_df.filter(landed_since(start)) if start else batch_df
            bounds = (
                f"{cutoff:%Y%m%dT%H%M%S%f}" if cutoff else "open"
                for cutoff in (start, end)
            )
            write_fn(
                sub_batch_df.filter(~landed_since(end)) if end else sub_batch_df,
                "-".join([label, *bounds]),
            )

    run_stream(df, table, split_and_write)
