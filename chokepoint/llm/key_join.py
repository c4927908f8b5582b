"""A self-join on 64-bit keys, for operators that generate roughly one key per word in the corpus.

Shuffling one row per key would cost several times the corpus size, so keys are shuffled in compressed packets at just
over eight bytes each. Each stage links the occurrences of a key locally and forwards only the earliest. This avoids
skew, even for a hot key found in a third of the corpus, and produces at most one link per occurrence.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

from chokepoint.llm.text import splitmix64

# Target number of entries a task joins at a time, and the maximum number of packets it partitions them into.
GROUP_ENTRIES = 1 << 20
FAN_OUT = 1 << 9

LINK_COLUMNS = ("doc_id", "part", "earlier_doc_id", "earlier_part")

_PACKET_SCHEMA = "group bigint, entries binary, links binary"


def build_entries(
    keys: np.ndarray, doc_id: int | np.ndarray, part: int | np.ndarray
) -> np.ndarray:
    """Build a 3 x N matrix with one (key, doc_id, part) entry per column."""
    matrix = np.empty((3, len(keys)), np.int64)
    matrix[0], matrix[1], matrix[2] = keys.view(np.int64), doc_id, part
    return matrix


def link_equal_keys(
    df: DataFrame,
    extract_entries: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
    expected_entries: int,
    group_size: int = GROUP_ENTRIES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Link each occurrence of a key after the first to one at the same or an earlier position; see `LINK_COLUMNS`.

    Positions are ordered by `doc_id`, then `part`. A position with the same key twice may link to itself. Links are
    deduplicated. `expected_entries` can be an estimate: it determines how many shuffles, each partitioning on another
    digit of the key, are needed to reach about `group_size` entries per group. Packets stay large at any corpus size.
    """
    n_groups = max(expected_entries / group_size, 1)
    n_levels = max(math.ceil(math.log(n_groups, fan_out)), 1)
    # Small groups would produce small packets in the next shuffle, so only the final shuffle uses the full fan-out.
    radix = min(math.ceil(n_groups ** (1 / n_levels)), fan_out)
    digit_specs = [
        (radix**level, radix if level < n_levels - 1 else fan_out)
        for level in range(n_levels)
    ]

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for chunk in _batch_matrices(
            (entries for batch in batches for entries in extract_entries(batch)),
            group_size,
        ):
            yield _partition_into_packets(
                *_link_to_earliest(chunk),
                int(rng.integers(radix**n_levels)),
                *digit_specs[0],
            )

    def make_reducer(level: int) -> Callable[[pa.Table], pa.Table]:
        def join_group(packets: pa.Table) -> pa.Table:
            earliest, links = _link_to_earliest(
                _unpack_packets(packets["entries"], 3),
                _unpack_packets(packets["links"], 4),
            )
            if level == n_levels:
                return pa.table(dict(zip(LINK_COLUMNS, links)))
            return pa.table(
                _partition_into_packets(
                    earliest, links, packets["group"][0].as_py(), *digit_specs[level]
                )
            )

        return join_group

    # Sort so that a retried task produces identical packets regardless of input row order.
    packets = df.sortWithinPartitions(*df.columns).mapInArrow(
        map_partition, _PACKET_SCHEMA
    )
    for level in range(1, n_levels):
        packets = packets.groupBy("group").applyInArrow(
            make_reducer(level), _PACKET_SCHEMA
        )
    schema = ", ".join(f"{name} bigint" for name in LINK_COLUMNS)
    return (
        packets.groupBy("group").applyInArrow(make_reducer(n_levels), schema).distinct()
    )


def _batch_matrices(
    matrices: Iterator[np.ndarray], batch_size: int
) -> Iterator[np.ndarray]:
    buffer, n_entries = [], 0
    for matrix in matrices:
        buffer.append(matrix)
        n_entries += matrix.shape[1]
        if n_entries >= batch_size or len(buffer) >= max(batch_size // 16, 1):
            yield np.hstack(buffer)
            buffer, n_entries = [], 0
    if buffer:
        yield np.hstack(buffer)


def _link_to_earliest(
    entries: np.ndarray, *existing_links: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the earliest entry per key, and distinct links to it from later entries, merged with `existing_links`."""
    order = np.argsort(entries[0])
    keys = entries[0, order]
    repeats = np.flatnonzero(keys[1:] == keys[:-1])
    is_duplicate = np.zeros(len(keys), bool)
    is_duplicate[order[repeats]] = is_duplicate[order[repeats + 1]] = True
    dup_indices = np.flatnonzero(is_duplicate)
    dup_indices = dup_indices[np.lexsort(entries[::-1, dup_indices])]

    is_first = np.ones(len(dup_indices), bool)
    is_first[1:] = entries[0, dup_indices[1:]] != entries[0, dup_indices[:-1]]
    later = dup_indices[~is_first]
    earliest = dup_indices[is_first][np.cumsum(is_first) - 1][~is_first]
    links = np.hstack(
        [np.vstack([entries[1:, later], entries[1:, earliest]]), *existing_links]
    )
    return (
        np.delete(entries, later, axis=1),
        links[:, np.unique(_hash_links(links), return_index=True)[1]],
    )


def _hash_links(links: np.ndarray) -> np.ndarray:
    hashes = np.zeros(links.shape[1], np.uint64)
    for values in links:
        hashes = splitmix64(hashes + values.astype(np.uint64) + 1)
    return hashes


def _partition_into_packets(
    entries: np.ndarray, links: np.ndarray, group: int, place_value: int, fan_out: int
) -> pa.RecordBatch:
    """Radix-partition into packets. Each target group is `group` with its `place_value` digit replaced by the key's."""
    compress = zstandard.ZstdCompressor(level=1).compress
    payloads = []
    for matrix, keys in (
        (entries, entries[0].astype(np.uint64)),
        (links, _hash_links(links)),
    ):
        digits = (keys // place_value % fan_out).astype(np.uint16)
        end_offsets = np.cumsum(np.bincount(digits, minlength=fan_out))
        parts = np.split(
            matrix.take(np.argsort(digits, kind="stable"), axis=1),
            end_offsets[:-1],
            axis=1,
        )
        payloads.append(
            pa.array(
                [compress(part.tobytes()) if part.size else None for part in parts],
                pa.binary(),
            )
        )
    target_groups = (
        group + (np.arange(fan_out) - group // place_value % fan_out) * place_value
    )
    has_data = payloads[0].is_valid().to_numpy(zero_copy_only=False) | payloads[
        1
    ].is_valid().to_numpy(zero_copy_only=False)
    return pa.record_batch(
        {"group": target_groups, "entries": payloads[0], "links": payloads[1]}
    ).filter(has_data)


def _unpack_packets(packets: pa.ChunkedArray, n_fields: int) -> np.ndarray:
    decompress = zstandard.ZstdDecompressor().decompress
    parts = [
        np.frombuffer(decompress(packet), np.int64)
        for packet in packets.drop_null().to_pylist()
    ]
    return np.hstack(
        [
            np.zeros((n_fields, 0), np.int64),
            *(part.reshape(n_fields, -1) for part in parts),
        ]
    )
