"""Default settings shared by all jobs. Every function that uses one also accepts it as an argument."""

from datetime import date

# Default as-of date for jobs called from Python, fixed so that reruns are reproducible. The CLI, which schedulers
# use, passes the current date.
AS_OF = date(2025, 6, 30)

# Broadcast threshold: a join side is broadcast only if neither its file size nor its decoded size exceeds this.
BROADCAST_BYTES = 16 * 1024 * 1024

# Maximum rows per group for a single task to sort or hold in memory. Larger groups are split.
TASK_ROWS = 100_000

# Maximum number of raw files per micro-batch of a stream or merge.
FILES_PER_BATCH = 10_000
