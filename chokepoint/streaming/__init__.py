"""Structured Streaming jobs that update tables incrementally as raw files arrive.

Rows can arrive months late and must never be dropped, so a watermark could never evict operator state.
The jobs therefore keep their state in the result table itself, merging each micro-batch into the
affected partitions.

By default a job processes all available files and exits, which suits scheduled runs. With a trigger interval
such as `every="5 minutes"`, it runs until stopped.
"""
