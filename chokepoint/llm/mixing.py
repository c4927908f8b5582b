"""Weighted source mixing, using a multivariate hypergeometric tree to assign blocks to shards.

Each source's documents are concatenated in a seeded random order into a stream, which repeats until it reaches the
source's target word count. The stream is split into fixed-size blocks, and the block count is the source's quota. A
binary tree over the shards splits the quotas with the same distribution as a global shuffle of all blocks. Each shard
takes a disjoint slice of a permutation of each source's blocks, then shuffles its own documents.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    regexp_count,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from chokepoint.llm.frames import (
    join_annotations,
    disable_broadcast,
    materialize_and_free_shuffles,
)
from chokepoint.llm.text import WORD, splitmix64

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

# Maximum number of sources, since per-source totals are collected and broadcast.
MAX_SOURCES = 100_000

# NumPy's sampler requires fewer than 10**9 items, so the block size grows to cap the block count at half of that.
_MAX_BLOCKS = 500_000_000


@dataclass(frozen=True)
class MixConfig:
    """Mix settings: output size as a `share` of the corpus, epoch limit, and shard and block sizes in words."""

    share: float = 1.0
    max_epochs: int = 3
    shard_words: int = 1 << 20
    block_words: int = 1 << 11
    seed: int = 0


def cycling_weights(
    sources: Sequence[Source], cycle: Sequence[float] = (1, 2, 3)
) -> dict[Source, float]:
    """Assign the weights in `cycle` to the sources round-robin, in the order given."""
    return {source: cycle[index % len(cycle)] for index, source in enumerate(sources)}


def compute_source_targets(
    source_sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    config: MixConfig,
) -> dict[Source, float]:
    """Allocate the word budget by weight, capping each source at its epoch limit and redistributing the excess."""
    if any(not 0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    active_sources = sorted(
        (source for source in source_sizes if weights.get(source)),
        key=lambda name: source_sizes[name] / weights[name],
    )
    word_budget = config.share * sum(source_sizes.values())
    total_weight = math.fsum(weights[source] for source in active_sources)
    targets = dict.fromkeys(source_sizes, 0.0)
    # Sorting by size-to-weight ratio puts capped sources first, so a single pass is enough.
    for source in active_sources:
        uncapped_target = (
            word_budget * weights[source] / max(total_weight, weights[source])
        )
        targets[source] = min(
            uncapped_target, float(config.max_epochs * source_sizes[source])
        )
        if targets[source] < uncapped_target:
            word_budget = word_budget - targets[source]
            total_weight = total_weight - weights[source]
    return targets


def plan_mix(
    docs: DataFrame, weights: Weights, config: MixConfig = MixConfig()
) -> tuple[DataFrame, DataFrame]:
    """Plan a mix without shuffling any text. Returns two DataFrames, both with a `key` identifying the document.

    The first has one row per input row: `doc_id`, its `size` in words, and its source's `source_size` and `target`. The
    second has one row per sampled occurrence of a document: its zero-based `epoch`, its `shard`, and `lot`, its sort
    key within the shard.

    `weights` is a mapping from source to weight, or a callable that builds one from the sources sorted in code point
    order, nulls last. Sources without a weight are not sampled. A document is included in full if its midpoint falls
    within the target, so each source deviates from its target by at most half a document. Null texts and texts without
    words are never sampled. Null sources and IDs are treated as ordinary values. Duplicate rows are counted each time
    and sampled together. The result is deterministic for a given seed, regardless of partitioning. Empty input produces
    empty output. Raises ValueError if there are more than `MAX_SOURCES` sources.
    """
    spark = docs.sparkSession
    word_count = regexp_count(coalesce("text", lit("")), lit(WORD)).cast("bigint")
    doc_sizes = materialize_and_free_shuffles(
        docs.select(_document_key(), word_count.alias("size"))
    )
    source_totals = (
        doc_sizes.groupBy("key.source")
        .agg(F.sum("size"), count("*"))
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    if len(source_totals) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources; group them first")
    source_totals.sort(key=lambda row: (row.source is None, row.source))
    source_sizes = {source: num_words for source, num_words, _ in source_totals}
    targets = compute_source_targets(
        source_sizes,
        weights(list(source_sizes)) if callable(weights) else weights,
        config,
    )

    source_stats = {
        "source": pa.array(source_sizes, pa.string()),
        "number": pa.array(range(len(source_sizes)), pa.int64()),
        "source_size": pa.array(source_sizes.values(), pa.int64()),
        "target": pa.array(targets.values(), pa.float64()),
        "stretches": pa.array(
            [math.isqrt(num_rows) for _, _, num_rows in source_totals], pa.int64()
        ),
    }
    source_stats = broadcast(spark.createDataFrame(pa.table(source_stats)))
    doc_sizes = doc_sizes.join(
        source_stats, col("key.source").eqNullSafe(col("source"))
    )

    total_words = sum(targets.values())
    block_words = max(config.block_words, math.ceil(total_words / _MAX_BLOCKS))
    quotas = np.array(
        [-(-math.ceil(target) // block_words) for target in targets.values()], np.int64
    )
    blocks = materialize_and_free_shuffles(
        _assign_blocks_to_shards(
            spark,
            quotas,
            max(math.ceil(total_words / config.shard_words), 1),
            config.seed,
        )
    )

    stream_offset = col("epoch") * col("source_size") + col("middle")
    assignments = (
        _compute_source_offsets(doc_sizes, config.seed)
        .withColumn("epoch", explode(sequence(lit(0), lit(config.max_epochs - 1))))
        .filter(stream_offset < col("target"))
        .withColumn("block", call_function("div", stream_offset, lit(block_words)))
        .join(disable_broadcast(blocks), ["number", "block"])
        .select(
            "key",
            "epoch",
            "shard",
            xxhash64(lit(config.seed), "key", "epoch").alias("lot"),
        )
    )
    return doc_sizes.select(
        "key", "key.doc_id", "size", "source_size", "target"
    ), materialize_and_free_shuffles(assignments)


def mix_sources(
    docs: DataFrame, weights: Weights, config: MixConfig = MixConfig()
) -> DataFrame:
    """Apply the plan from `plan_mix`, returning one row per sampled occurrence with `epoch`, `shard` and `position`.

    Each shard is contained in a single partition and sorted by `position`, which starts at 1.
    """
    _, assignments = plan_mix(docs, weights, config)
    sampled_docs = join_annotations(
        disable_broadcast(docs),
        assignments,
        _document_key(),
        lambda assignment: {
            "epoch": assignment["epoch"],
            "shard": assignment["shard"],
            "position": assignment["lot"],
        },
        how="inner",
    )
    return sampled_docs.withColumn(
        "position", row_number().over(Window.partitionBy("shard").orderBy("position"))
    )


def compute_shard_quotas(
    quotas: np.ndarray, shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-source block counts assigned to all earlier shards and to this shard.

    Each tree node's split is seeded by its shard range, so every shard traverses the same tree without coordination.
    Shard totals differ by at most one block.
    """
    total_blocks = int(quotas.sum())
    offsets = np.zeros_like(quotas)
    low = 0
    high = shards
    while high - low > 1:
        middle = (low + high) // 2
        num_draws = total_blocks * middle // shards - total_blocks * low // shards
        left_quotas = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(quotas, num_draws)
        if shard < middle:
            quotas, high = left_quotas, middle
        else:
            quotas = quotas - left_quotas
            offsets = offsets + left_quotas
            low = middle
    return offsets, quotas


def permute(indices: np.ndarray, size: int, seed: Sequence[int]) -> np.ndarray:
    """Map `indices` through a seeded permutation of range(size), using a Feistel network with cycle walking."""
    half_bits = (size.bit_length() + 1) // 2
    mask = (1 << half_bits) - 1
    round_keys = np.random.SeedSequence(seed).generate_state(4, np.uint64)
    permuted = indices.astype(np.uint64)
    pending = np.ones(len(indices), bool)
    while pending.any():
        left = permuted[pending] >> half_bits
        right = permuted[pending] & mask
        for key in round_keys:
            left, right = right, left ^ (splitmix64(right ^ key) & mask)
        permuted[pending] = left << half_bits | right
        pending = permuted >= size
    return permuted.astype(np.int64)


def _document_key() -> Column:
    return struct("doc_id", "source", xxhash64("text").alias("text_hash")).alias("key")


def _assign_blocks_to_shards(
    spark: SparkSession, quotas: np.ndarray, shards: int, seed: int
) -> DataFrame:
    """Assign a `shard` to every `block` of every source. The `number` column holds the source index."""

    def sample_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            offsets, counts = compute_shard_quotas(quotas, shards, shard, seed)
            blocks = [
                permute(
                    offsets[source_index] + np.arange(counts[source_index]),
                    int(quotas[source_index]),
                    [seed, source_index],
                )
                for source_index in np.flatnonzero(counts)
            ]
            if blocks:
                source_indices = np.repeat(np.arange(len(counts)), counts)
                yield pa.record_batch(
                    {
                        "number": source_indices,
                        "block": np.concatenate(blocks),
                        "shard": np.full(len(source_indices), shard),
                    }
                )

    num_partitions = min(shards, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return spark.range(0, shards, 1, num_partitions).mapInArrow(
        sample_blocks, "number bigint, block bigint, shard bigint"
    )


def _compute_source_offsets(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Compute `middle`, the word offset of each document's midpoint in its source's stream.

    Uses a two-level prefix sum. A source with n documents is hashed into sqrt(n) buckets (`stretch`), which keeps the
    window partitions small both within and across buckets.
    """
    sort_key = xxhash64(lit(seed), "key")
    bucketed_docs = doc_sizes.filter("size > 0").withColumn(
        "stretch", pmod(sort_key, "stretches")
    )
    source_window = Window.partitionBy("number").orderBy("stretch")
    bucket_totals = bucketed_docs.groupBy("number", "stretch").agg(
        F.sum("size").alias("words")
    )
    bucket_offsets = bucket_totals.select(
        "number",
        "stretch",
        (F.sum("words").over(source_window) - col("words")).alias("start"),
    )
    doc_totals = bucketed_docs.groupBy(
        "number", "stretch", "source_size", "target", "key"
    ).agg(F.sum("size").alias("words"))
    end_offset = col("start") + F.sum("words").over(
        Window.partitionBy("number", "stretch").orderBy(sort_key, "key")
    )
    return doc_totals.join(bucket_offsets, ["number", "stretch"]).withColumn(
        "middle", end_offset - expr("(words + 1) DIV 2")
    )
