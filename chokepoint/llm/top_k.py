"""Exact top-k maximum inner product search, pruned by vector norms and partial inner products in the SVD basis."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from chokepoint.llm.frames import materialize_and_free_shuffles
from chokepoint.llm.text import iter_slices

# Maximum number of vector components on each side of a tile.
BLOCK_CELLS = 1 << 21

# Maximum vector dimension. The Gram matrix is collected to the driver and its top singular vectors go to every task.
MAX_WIDTH = 4096

# Fraction of the candidates' total squared norm captured by the components used for partial inner products.
HEAD_ENERGY = 0.8

_QUERY_STEP, _CANDIDATE_STEP = 256, 1024

# Bounds are widened by this fraction of the product of the norms, which far exceeds any rounding error.
_SLACK = 1e-9

_LONG = np.iinfo(np.int64)


def quantize(vector: Column, scale: int = 1024) -> Column:
    """Quantize each component x to floor(scale * x). Return null if any component is null or non-finite."""
    all_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return when(
        all_finite, transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    block_cells: int = BLOCK_CELLS,
) -> DataFrame:
    """Return each query's top `k` candidates, excluding itself, as `query_id`, `rank`, `vec_id` and exact `score`.

    Both inputs have a `vec_id` and an integer `vector`. They are partitioned into blocks, and each task searches one
    tile (a query block and a candidate block), so neither input is broadcast or loaded in full. The per-tile results
    are then merged.

    Ties are broken by the smaller id. Rows with a null id, vector or component are dropped. Duplicate ids keep their
    greatest vector. Short vectors are zero-padded, and scores are clamped to the int64 range. A query with fewer than
    `k` candidates returns all of them; a query with none produces no rows.
    """
    queries, candidates = materialize_and_free_shuffles(
        _clean_vectors(queries)
    ), materialize_and_free_shuffles(_clean_vectors(candidates))
    (n_queries, query_width), (n_candidates, candidate_width) = (
        df.agg(count("*"), F.max(size("vector"))).first()
        for df in (queries, candidates)
    )
    width = max(query_width or 1, candidate_width or 1)
    if width > MAX_WIDTH:
        raise ValueError(
            f"a vector has {width} components, and at most {MAX_WIDTH} can be searched"
        )
    basis = _top_singular_vectors(candidates, width)
    block_rows = max(block_cells // width, 1)
    query_blocks = max(math.ceil(n_queries / block_rows), 1)
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    candidate_blocks = max(
        math.ceil(n_candidates / block_rows), math.ceil(parallelism / query_blocks)
    )

    def search(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_tile(
            _VectorBlock(query_table, basis), _VectorBlock(candidate_table, basis), k
        )

    query_tiles = _replicate_to_tiles(
        queries, "query_block", query_blocks, "candidate_block", candidate_blocks
    )
    candidate_tiles = _replicate_to_tiles(
        candidates, "candidate_block", candidate_blocks, "query_block", query_blocks
    )
    tile_top_k = query_tiles.cogroup(candidate_tiles).applyInArrow(
        search, "query_id bigint, vec_id bigint, score bigint"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return tile_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    vectors = vectors.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    )
    valid_vectors = vectors.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    return valid_vectors.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _replicate_to_tiles(
    vectors: DataFrame, block_col: str, n_blocks: int, other: str, n_other_blocks: int
):
    """Hash each vector into a block, replicate it for every block of the other side, and group by tile."""
    bucketed = vectors.withColumn(
        block_col, pmod(xxhash64("vec_id"), lit(n_blocks)).cast("int")
    )
    replicated = bucketed.withColumn(
        other, explode(sequence(lit(0), lit(n_other_blocks - 1)))
    )
    return replicated.groupBy("query_block", "candidate_block")


def _top_singular_vectors(candidates: DataFrame, width: int) -> np.ndarray:
    """Return the right singular vectors that capture `HEAD_ENERGY`, as columns. Spark aggregates the Gram matrix."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            for vectors in iter_slices(batch["vector"], batch["vector"]):
                rows = _to_matrix(vectors, width).astype(float)
                total += rows.T @ rows
        yield pa.record_batch({"cell": np.arange(total.size), "product": total.ravel()})

    partial_grams = candidates.select("vector").mapInArrow(
        compute_partial_gram, "cell bigint, product double"
    )
    gram_cells = (
        partial_grams.groupBy("cell").agg(F.sum("product").alias("product")).toArrow()
    )
    gram = np.zeros((width, width))
    gram.flat[gram_cells["cell"].to_numpy()] = gram_cells["product"].to_numpy()
    basis, energies, _ = np.linalg.svd(gram)
    return basis[
        :, : np.searchsorted(energies.cumsum(), HEAD_ENERGY * energies.sum()) + 1
    ]


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


class _VectorBlock:
    """Vectors sorted by descending norm, with their projections onto the truncated SVD basis and residual norms."""

    def __init__(self, rows: pa.Table, basis: np.ndarray):
        vectors = _to_matrix(rows["vector"], len(basis))
        norms = np.linalg.norm(vectors, axis=1)
        order = np.argsort(-norms)
        self.ids = rows["vec_id"].to_numpy()[order]
        self.vectors = vectors[order]
        self.lengths = norms[order]
        self.heads = self.vectors @ basis
        self.residuals = np.linalg.norm(self.vectors - self.heads @ basis.T, axis=1)


def _search_tile(queries: _VectorBlock, candidates: _VectorBlock, k: int) -> pa.Table:
    results = [np.zeros((3, 0), np.int64)]
    thresholds = np.full(len(queries.ids), -np.inf)
    for query_start in range(0, len(queries.ids), _QUERY_STEP):
        active = np.arange(
            query_start, min(query_start + _QUERY_STEP, len(queries.ids))
        )
        top_k = results[0]
        start = 0
        while start < len(candidates.ids) and len(active):
            # Start with small batches, since nothing can be pruned until each query has k scores.
            batch = slice(start, start + min(start + k + 1, _CANDIDATE_STEP))
            # Candidates are sorted by descending norm, so a query is done once this bound falls below its threshold.
            norm_bounds = queries.lengths[active] * candidates.lengths[start]
            can_improve = norm_bounds * (1 + _SLACK) >= thresholds[active]
            active = active[can_improve]
            norm_bounds = norm_bounds[can_improve]
            score_bounds = queries.heads[active] @ candidates.heads[batch].T
            score_bounds += np.outer(
                queries.residuals[active], candidates.residuals[batch]
            )
            rows, columns = np.nonzero(
                score_bounds >= (thresholds[active] - _SLACK * norm_bounds)[:, None]
            )
            rows, columns = active[rows], columns + start
            scored = np.stack(
                [
                    rows,
                    candidates.ids[columns],
                    _exact_scores(queries, rows, candidates, columns),
                ]
            )
            top_k, ranks = _top_k_per_query(
                np.hstack([top_k, scored[:, queries.ids[rows] != scored[1]]]), k
            )
            kth_best = top_k[:, (ranks == k - 1) & (top_k[2] > _LONG.min)]
            thresholds[kth_best[0]] = kth_best[2]
            start = batch.stop
        results.append(top_k)
    rows, ids, scores = np.hstack(results)
    return pa.table({"query_id": queries.ids[rows], "vec_id": ids, "score": scores})


def _exact_scores(
    queries: _VectorBlock,
    rows: np.ndarray,
    candidates: _VectorBlock,
    columns: np.ndarray,
) -> np.ndarray:
    scores = np.zeros(len(rows), np.int64)
    batch_size = max(BLOCK_CELLS // queries.vectors.shape[1], 1)
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        left = queries.vectors[rows[batch]]
        right = candidates.vectors[columns[batch]]
        scores[batch] = np.einsum("ij,ij->i", left, right)
        may_overflow = (
            queries.lengths[rows[batch]] * candidates.lengths[columns[batch]]
            > _LONG.max / 2
        )
        unclipped = (
            left[may_overflow].astype(object) * right[may_overflow].astype(object)
        ).sum(axis=1)
        scores[batch][may_overflow] = np.clip(unclipped, _LONG.min, _LONG.max)
    return scores


def _top_k_per_query(scored: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top `k` (query, id, score) columns of `scored`, and their zero-based ranks."""
    scored = scored[:, np.lexsort((scored[1], ~scored[2], scored[0]))]
    ranks = np.arange(scored.shape[1]) - np.searchsorted(scored[0], scored[0])
    return scored[:, ranks < k], ranks[ranks < k]
