"""Near-duplicate document clustering using circulant MinHash, LSH banding and exact Jaccard verification.

Documents with identical shingle sets are deduplicated first, and the rest are hashed into one bucket per band. Buckets
are never expanded into all their pairs, and a bucket is resolved once its members are in one connected component:

1. Compare every member with the bucket's pivot. This resolves nearly all buckets, regardless of size.
2. Use an exact bound to prune members that cannot match another component, such as those that only share a passage.
3. Compare members outside the bucket's main component with a growing portion of the bucket, in tiles of bounded size,
   until they merge into the main component or have been compared with every member.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from chokepoint.llm.frames import (
    add_arrow_columns,
    disable_broadcast,
    cache_per_worker,
    materialize_and_free_shuffles,
)
from chokepoint.llm.text import to_utf8_bytes, splitmix64, hash_windows, hash_words
from chokepoint.operators.graphs import connected_components, relabel_nodes

Counts = TypeVar("Counts", Column, np.ndarray)

# Shingle budget for each side of a tile. A fixed per-document overhead bounds the number of short documents per tile.
TILE_SHINGLES = 1 << 17
_DOCUMENT_SHINGLES = 128

# Per-round growth factor for the number of strips compared with members outside a bucket's main component.
_STRIP_GROWTH = 8

_SHINGLES_PER_STEP = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching settings. Two documents match if the Jaccard similarity of their shingle sets is at least `percent`%.

    A pair exactly at the threshold shares no band with probability (1 - (percent / 100) ** band_rows) ** bands,
    or about one in a million with the defaults. Each permutation has 2 ** `permutation_bits` elements.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 50
    band_rows: int = 5
    permutation_bits: int = 22
    seed: int = 0

    def is_reached(self, overlap: Counts, size: Counts, other_size: Counts) -> Counts:
        """Return whether two sets of the given sizes that share `overlap` shingles meet the Jaccard threshold."""
        return (100 + self.percent) * overlap >= self.percent * (size + other_size)


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the smallest ID in the connected component, and that document is the one kept. Shingles are word
    n-grams with ASCII letters lowercased, compared by 64-bit hash; a text shorter than one shingle counts as a single
    shingle. Null texts and texts without words match nothing. Rows with a null ID also match nothing, and are kept with
    a null component. Duplicate rows get the same result, and an ID with several texts gets the matches of all of them.
    Empty input produces empty output.
    """
    signatures = materialize_and_free_shuffles(_sign(docs, config))
    eligible_docs = signatures.filter("doc_id IS NOT NULL AND size > 0")
    first_occurrence = F.min(struct("doc_id", "size", "buckets")).alias("first")
    distinct_docs = materialize_and_free_shuffles(
        eligible_docs.groupBy("digest").agg(
            first_occurrence, F.count("*").alias("copies")
        )
    )
    originals = distinct_docs.filter("copies > 1").select(
        "digest", col("first.doc_id").alias("target")
    )
    duplicate_edges = eligible_docs.join(originals, "digest").select(
        col("doc_id").alias("source"), "target"
    )

    members = distinct_docs.selectExpr(
        "first.doc_id", "first.size", "explode(first.buckets) AS bucket"
    )
    members = _filter_unresolved_buckets(members.withColumn("component", col("doc_id")))
    components = _cluster_buckets(
        members, _build_shingle_sets(docs, members, config), duplicate_edges, config
    )
    component = coalesce("component", "doc_id")
    return signatures.join(components, "doc_id", "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the input rows that `find_near_duplicates` marks as kept, unchanged."""
    duplicate_ids = materialize_and_free_shuffles(
        find_near_duplicates(docs, config).filter(~col("kept")).select("doc_id")
    )
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the sorted, distinct hashes of a text's shingles."""
    word_hashes = hash_words(text.lower().split())
    shingles = np.sort(
        hash_windows(word_hashes, max(min(shingle_words, len(word_hashes)), 1))
    )
    return np.delete(shingles, np.flatnonzero(shingles[1:] == shingles[:-1]))


class CirculantMinHash:
    """MinHash with two permutations: the first shuffles the input, and coordinate k uses the second shifted by k."""

    def __init__(self, coordinates: int, bits: int, seed: int):
        rng = np.random.default_rng(seed)
        indices = np.arange(1 << bits, dtype=np.uint32)
        self.bits = bits
        self.scatter = rng.permutation(indices)
        # Row i holds the permuted value of index i under every shift, contiguous in memory.
        wrapped = np.resize(rng.permutation(indices), len(indices) + coordinates)
        self.shifted = sliding_window_view(wrapped, coordinates)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        indices = self.scatter[shingles >> (64 - self.bits)]
        min_hashes = np.full(self.shifted.shape[1], np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(indices), _SHINGLES_PER_STEP):
            np.minimum(
                min_hashes,
                self.shifted[indices[start : start + _SHINGLES_PER_STEP]].min(axis=0),
                out=min_hashes,
            )
        return min_hashes


def _sign(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute the `size`, `digest` and LSH `buckets` of each row's shingle set."""
    band_shape = (config.bands, config.band_rows)
    minhash_args = (band_shape[0] * band_shape[1], config.permutation_bits, config.seed)
    get_minhash = cache_per_worker(docs.sparkSession, CirculantMinHash, *minhash_args)
    coordinates = np.arange(1, band_shape[0] * band_shape[1] + 1, dtype=np.uint64) << 32

    def compute_fingerprints(texts: pa.Array) -> tuple[list, list, list]:
        shingle_sets = [
            hash_shingles(text, config.shingle_words) for text in to_utf8_bytes(texts)
        ]
        signatures = np.array(
            [get_minhash().signature(shingles) for shingles in shingle_sets]
        )
        buckets = (
            splitmix64(signatures | coordinates)
            .reshape(-1, *band_shape)
            .sum(axis=2)
            .view(np.int64)
        )
        return (
            [len(shingles) for shingles in shingle_sets],
            [xxh3_128_digest(shingles) for shingles in shingle_sets],
            list(buckets),
        )

    texts = docs.select("doc_id", "text")
    return add_arrow_columns(
        texts,
        compute_fingerprints,
        ["text"],
        "size bigint, digest binary, buckets array<bigint>",
    ).drop("text")


def _build_shingle_sets(
    docs: DataFrame, members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compute the full set of `shingles` for each document that shares a bucket with another."""

    def compute_shingles(texts: pa.Array) -> tuple[list]:
        return (
            [
                hash_shingles(text, config.shingle_words).view(np.int64)
                for text in to_utf8_bytes(texts)
            ],
        )

    texts = disable_broadcast(docs.select("doc_id", "text")).join(
        members.select("doc_id").distinct(), "doc_id"
    )
    return disable_broadcast(
        materialize_and_free_shuffles(
            add_arrow_columns(
                texts, compute_shingles, ["text"], "shingles array<bigint>"
            ).drop("text")
        )
    )


def _cluster_buckets(
    members: DataFrame,
    shingle_sets: DataFrame,
    copies: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Return the `component` of each `doc_id`, omitting the smallest ID in each component."""
    # When documents extend the same base text, the smallest is the most likely to match the others.
    pivots = members.groupBy("bucket").agg(
        min_by("doc_id", struct("size", "doc_id")).alias("pivot")
    )
    members = materialize_and_free_shuffles(
        members.join(materialize_and_free_shuffles(pivots), "bucket")
    )
    components = merges = _compute_component_merges(
        _find_pivot_edges(members, shingle_sets, config).union(copies)
    )
    members = members.filter("doc_id != pivot")
    max_strips = 1
    while not (
        members := _filter_remaining_candidates(members, merges, shingle_sets, config)
    ).isEmpty():
        members = _with_tile_layout(members)
        max_strips = max_strips * _STRIP_GROWTH
        merges = _compute_component_merges(
            _tile_links(members, shingle_sets, max_strips, config)
        )
        components = relabel_nodes(components, "component", merges).union(merges)
        members = members.filter(col("strips") > max_strips)
    return components


def _filter_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Keep members of buckets that span multiple components, adding the bucket's minimum set size as `smallest`."""
    is_unresolved = (F.min("component") < F.max("component")).alias("is_open")
    buckets = (
        members.groupBy("bucket")
        .agg(F.min("size").alias("smallest"), is_unresolved)
        .filter("is_open")
        .drop("is_open")
    )
    return materialize_and_free_shuffles(
        members.select("bucket", "doc_id", "size", "component").join(
            materialize_and_free_shuffles(buckets), "bucket"
        )
    )


def _find_pivot_edges(
    members: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges from members (`source`) to pivots (`target`) whose exact Jaccard similarity meets the threshold."""
    size_filter = config.is_reached(col("smallest"), col("size"), col("smallest"))
    pairs = (
        members.filter(size_filter)
        .selectExpr("doc_id AS source", "pivot AS target")
        .filter("source != target")
    )
    pairs = pairs.distinct().join(shingle_sets.toDF("target", "target_set"), "target")
    overlap = F.size(array_intersect("source_set", "target_set")).cast("bigint")
    is_similar = config.is_reached(
        overlap, F.size("source_set").cast("bigint"), F.size("target_set")
    )
    return (
        pairs.join(shingle_sets.toDF("source", "source_set"), "source")
        .filter(is_similar)
        .select("source", "target")
    )


def _compute_component_merges(links: DataFrame) -> DataFrame:
    """Map each linked `doc_id` to the smallest ID in its connected `component`, omitting self-mappings."""
    nodes = connected_components(materialize_and_free_shuffles(links))
    min_ids = materialize_and_free_shuffles(
        nodes.groupBy("component").agg(F.min("node").alias("smallest"))
    )
    merges = nodes.join(min_ids, "component").filter("node > smallest")
    return materialize_and_free_shuffles(
        merges.selectExpr("node AS doc_id", "smallest AS component")
    )


def _filter_remaining_candidates(
    members: DataFrame,
    merges: DataFrame,
    shingle_sets: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Apply `merges`, then keep members that share enough shingles with other components to match in their bucket."""
    if (
        members.isEmpty()
        or (
            members := _filter_unresolved_buckets(
                materialize_and_free_shuffles(
                    relabel_nodes(members, "component", merges)
                )
            )
        ).isEmpty()
    ):
        return members
    candidate_docs = shingle_sets.join(
        members.select("doc_id", "component").distinct(), "doc_id"
    )
    doc_shingles = candidate_docs.select(
        "doc_id", "component", explode("shingles").alias("shingle")
    )
    shingle_flags = doc_shingles.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("is_shared")
    )
    shared_counts = (
        doc_shingles.join(
            materialize_and_free_shuffles(shingle_flags.filter("is_shared")), "shingle"
        )
        .groupBy("doc_id")
        .count()
    )
    is_candidate = config.is_reached(
        col("count"), col("size"), greatest("smallest", "count")
    )
    return _filter_unresolved_buckets(
        materialize_and_free_shuffles(
            members.join(shared_counts, "doc_id").filter(is_candidate)
        )
    )


def _with_tile_layout(members: DataFrame) -> DataFrame:
    """Add each bucket's largest component as `main`, along with the dimensions of its tile grid.

    `strips` is the number of chunks needed for all members, and `batches` the number needed for those outside `main`.
    """
    component_loads = members.groupBy("bucket", "component").agg(
        F.sum(col("size") + _DOCUMENT_SHINGLES).alias("load")
    )
    layouts = component_loads.groupBy("bucket").agg(
        max_by("component", struct("load", "component")).alias("main"),
        ceil(F.sum("load") / TILE_SHINGLES).alias("strips"),
        ceil((F.sum("load") - F.max("load")) / TILE_SHINGLES).alias("batches"),
    )
    return materialize_and_free_shuffles(
        members.join(materialize_and_free_shuffles(layouts), "bucket")
    )


def _tile_links(
    members: DataFrame,
    shingle_sets: DataFrame,
    max_strips: int,
    config: SimilarityConfig,
) -> DataFrame:
    """Find edges between components by comparing each probe batch with its bucket's first `max_strips` strips.

    Probes (`is_outsider`) are the members outside the bucket's main component.
    """

    def assign_chunk(count_column: str) -> Column:
        return pmod(xxhash64("bucket", "doc_id"), count_column) + 1

    def explode_chunk_ids(count: Column) -> Column:
        return explode(sequence(lit(1), count))

    def verify_tile(tile: pa.Table) -> pa.Table:
        edges = np.array(list(_find_spanning_edges(tile, config)), np.int64).reshape(
            -1, 2
        )
        return pa.table({"source": edges[:, 0], "target": edges[:, 1]})

    num_strips = least("strips", lit(max_strips))
    probe_columns = {
        "batch": assign_chunk("batches"),
        "strip": explode_chunk_ids(num_strips),
        "is_outsider": lit(True),
    }
    candidate_columns = {
        "batch": explode_chunk_ids(col("batches")),
        "strip": assign_chunk("strips"),
        "is_outsider": lit(False),
    }
    assignments = members.filter("component != main").withColumns(probe_columns)
    assignments = assignments.union(
        members.filter(assign_chunk("strips") <= max_strips).withColumns(
            candidate_columns
        )
    )
    tiles = assignments.join(shingle_sets, "doc_id").select(
        "bucket", "batch", "strip", "is_outsider", "component", "shingles"
    )
    return tiles.groupBy("bucket", "batch", "strip").applyInArrow(
        verify_tile, "source bigint, target bigint"
    )


def _find_spanning_edges(
    tile: pa.Table, config: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield a minimal set of edges connecting each probe's component to the components of its matching candidates."""
    tile = tile.sort_by("is_outsider")
    num_candidates = len(tile) - pc.sum(tile["is_outsider"]).as_py()
    labels = tile["component"].to_numpy().copy()
    sizes = pc.list_value_length(tile["shingles"]).to_numpy().astype(np.int64)
    offsets = np.cumsum(sizes) - sizes
    distinct_shingles, shingle_ids = np.unique(
        pc.list_flatten(tile["shingles"]).to_numpy(), return_inverse=True
    )
    for probe in range(num_candidates, len(tile)):
        is_in_probe = np.zeros(len(distinct_shingles), bool)
        is_in_probe[shingle_ids[offsets[probe] :][: sizes[probe]]] = True
        overlaps = np.add.reduceat(
            is_in_probe[shingle_ids[: offsets[num_candidates]]],
            offsets[:num_candidates],
            dtype=np.int64,
        )
        matched_labels = labels[:num_candidates][
            config.is_reached(overlaps, sizes[:num_candidates], sizes[probe])
        ]
        labels_to_merge = np.setdiff1d(matched_labels, labels[probe])
        yield from ((labels[probe], label) for label in labels_to_merge)
        labels[np.isin(labels, labels_to_merge)] = labels[probe]
