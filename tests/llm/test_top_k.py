"""Test the pruned top-k search against brute-force scoring of all pairs."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from chokepoint.llm import top_k
from chokepoint.llm.top_k import quantize, top_inner_products
from tests.support import assert_rows, create_df, collect_tuples

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def reference_top_k(queries, candidates, k):
    for query_id, query in queries:
        scores = {
            vec_id: sum(a * b for a, b in zip(query, vector))
            for vec_id, vector in candidates
            if vec_id != query_id
        }
        ranked = sorted(
            (-min(max(score, -(2**63)), 2**63 - 1), vec_id)
            for vec_id, score in scores.items()
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        )


def generate_skewed_vectors(count):
    """Generate vectors with widely varying norms and variance concentrated in a few directions."""
    rng = np.random.default_rng(0)
    vectors = (
        rng.normal(size=(count, 16)) * 0.7 ** np.arange(16) @ rng.normal(size=(16, 16))
    )
    return list(
        enumerate((100 * vectors * rng.lognormal(size=(count, 1))).astype(int).tolist())
    )


@pytest.mark.parametrize("block_cells", [16 * 40, top_k.BLOCK_CELLS])
def test_top_k_is_exact_across_block_sizes_and_breaks_ties_by_lowest_id(
    spark, block_cells
):
    rows = generate_skewed_vectors(400)
    rows += [(1000 - n, max(vector for _, vector in rows)) for n in range(200)]
    result_df = top_inner_products(
        create_df(spark, VECTOR_SCHEMA, rows[::7]),
        create_df(spark, VECTOR_SCHEMA, rows),
        10,
        block_cells,
    )
    assert_rows(result_df, reference_top_k(rows[::7], rows, 10))


def test_bounds_prune_most_exact_score_computations(monkeypatch):
    rows = generate_skewed_vectors(3000)
    pair_counts = []
    original_exact_scores = top_k._exact_scores
    table = pa.table(list(zip(*rows)), names=["vec_id", "vector"])
    directions = np.linalg.svd(
        np.array([vector for _, vector in rows]), full_matrices=False
    )[2][:3].T
    monkeypatch.setattr(
        top_k,
        "_exact_scores",
        lambda *args: pair_counts.append(len(args[1])) or original_exact_scores(*args),
    )
    result = top_k._search_tile(
        top_k._VectorBlock(table[:20], directions),
        top_k._VectorBlock(table, directions),
        5,
    )
    assert_rows(
        result,
        [
            (query_id, vec_id, score)
            for query_id, _, vec_id, score in reference_top_k(rows[:20], rows, 5)
        ],
    )
    assert sum(pair_counts) < 0.05 * 20 * 3000


def test_handles_edge_case_vectors_and_conflicting_columns(spark):
    valid_rows = [
        (1, [1, 2]),
        (2, [0, 0]),
        (3, [-3]),
        (4, []),
        (5, [1, 2, 7]),
        (6, [2**62, 2**62]),
        (7, [-(2**62), 1]),
    ]
    ignored_rows = [(1, [1, 2]), (5, [0]), (8, None), (9, [1, None]), (None, [5, 5])]
    vectors_df = create_df(spark, VECTOR_SCHEMA, valid_rows + ignored_rows).withColumns(
        dict.fromkeys(["score", "query_block"], lit("mine"))
    )
    assert_rows(
        top_inner_products(vectors_df, vectors_df),
        reference_top_k(valid_rows, valid_rows, 10),
    )


def test_quantize_rounds_down_and_rejects_non_finite_values(spark):
    rows = [[0.5, -0.0001, 1.0], None, [1.0, None], [float("nan")], [float("-inf")]]
    quantized_df = create_df(spark, "x array<float>", [(row,) for row in rows]).select(
        quantize(col("x"))
    )
    assert collect_tuples(quantized_df) == [
        ([512, -1, 1024],),
        (None,),
        (None,),
        (None,),
        (None,),
    ]


@pytest.mark.parametrize(("queries", "candidates"), [(0, 1), (1, 0)])
def test_empty_queries_or_candidates_return_no_rows(spark, queries, candidates):
    assert_rows(
        top_inner_products(
            *(
                create_df(spark, VECTOR_SCHEMA, [(1, [1])] * num_rows)
                for num_rows in (queries, candidates)
            )
        ),
        [],
    )
