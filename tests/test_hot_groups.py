"""Tests that skew-aware operators match brute-force results, whether or not they split large groups."""

import itertools
import random
import statistics
from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, desc_nulls_last, expr, spark_partition_id

from chokepoint.operators import joins
from chokepoint.operators.clustering import refine_clusters
from chokepoint.operators.correlation import correlation_matrix
from chokepoint.operators.graphs import connected_components, hop_distances, pagerank
from chokepoint.operators.lookups import map_codes
from chokepoint.operators.ordering import (
    SLICE,
    assign_ids,
    with_adjacent_rows,
    slice_long_series,
)
from chokepoint.operators.quantiles import exact_median
from chokepoint.plans.supply.score import score_supply
from tests.brute_force import reference_pagerank
from tests.support import assert_rows, code_maps, create_df, collect_tuples


@pytest.fixture
def skewed(spark):
    """Return (rows, df) with a long series, a group of duplicates, a long null-key series and many short series."""
    rng = random.Random(1)
    rows = [
        ("long", rng.choice([None, *range(20)]), rng.choice([None, *range(50)]))
        for _ in range(600)
    ]
    rows += [("copies", 1, 1)] * 600 + [("copies", 0, 5), ("copies", None, 5)]
    rows += [(None, rng.randrange(9), rng.randrange(9)) for _ in range(300)]
    rows += [(f"short{n % 60}", rng.randrange(9), None) for n in range(300)]
    return rows, create_df(spark, "k string, t int, v int", rows).repartition(12)


@pytest.mark.parametrize("task_rows", [50, 100_000])
def test_adjacent_rows_are_correct_across_slice_boundaries(skewed, task_rows):
    rows, df = skewed
    expected = []
    for key in {row[0] for row in rows}:
        ordered = sorted(
            (row[1:] for row in rows if row[0] == key),
            key=lambda row: [(x is None, x) for x in row],
        )
        padded = [(None, None), *ordered, (None, None)]
        expected += [
            (key, *row, n + 1, *padded[n], *padded[n + 2])
            for n, row in enumerate(ordered)
        ]
    sliced_df = slice_long_series(df, ["k"], ["t", "v"], task_rows=task_rows)
    adjacent_df = with_adjacent_rows(sliced_df, ["k"], ["t", "v"], ["t", "v"])
    assert_rows(
        adjacent_df.select("k", "t", "v", "position", "before.*", "after.*"), expected
    )


def test_slicing_splits_long_series_and_duplicate_rows(skewed):
    sliced_df = slice_long_series(
        skewed[1], ["k"], ["t", "v"], probe=skewed[1].select("k"), task_rows=50
    )
    sizes = collect_tuples(sliced_df.groupBy("k", SLICE).count())
    assert max(size for _, _, size in sizes) <= 300
    assert {key for key, slice_id, _ in sizes if slice_id is not None} == {
        "long",
        "copies",
        None,
    }


@pytest.mark.parametrize(
    "join",
    [
        lambda fact_df, dim_df: joins.attach(
            fact_df, fact_df.groupBy("k").count(), ["k"]
        ),
        lambda fact_df, dim_df: map_codes(
            fact_df, col("k"), dim_df.groupBy("code").agg(expr("min(label) label")), "x"
        ),
        lambda fact_df, dim_df: joins.link_dimension(fact_df, dim_df, "k", "code"),
        lambda fact_df, dim_df: joins.pair_feeds(dim_df, fact_df, "code", "k"),
    ],
    ids=["attach", "map_codes", "link_dimension", "pair_feeds"],
)
def test_hot_key_uses_skew_join_when_broadcast_is_disabled(
    spark, configured, monkeypatch, capsys, join
):
    fact_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 500) AS k", "xxhash64(id) AS load"
    )
    dim_df = spark.range(500).selectExpr("id % 500 AS code", "string(id) AS label")
    monkeypatch.setattr(joins, "input_files", lambda df: [("huge", 2**40, 0)])
    conf_overrides = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    }
    with configured(conf_overrides):
        joined_df = join(fact_df, dim_df)
        assert len(joined_df.toArrow()) == 60_000
        joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_pair_feeds_distributes_single_join_key_across_partitions(spark, configured):
    left_df, right_df = (
        spark.range(3000, numPartitions=1).selectExpr(f"'dry' AS {key}")
        for key in ("name", "index")
    )
    with configured({"spark.sql.shuffle.partitions": "32"}):
        partition_counts_df = (
            joins.pair_feeds(left_df, right_df, "name", "index")
            .groupBy(spark_partition_id())
            .count()
        )
        sizes = [size for _, size in collect_tuples(partition_counts_df)]
    assert sum(sizes) == 3000 * 3000
    assert max(sizes) < sum(sizes) / 8


def test_ids_are_consecutive_and_follow_sort_order(skewed, configured):
    rows, df = skewed
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rows_with_ids = sorted(
            collect_tuples(assign_ids(df, "id", [desc_nulls_last("k")])),
            key=lambda row: row[-1],
        )
    keys = [row[0] for row in rows]
    assert [row[-1] for row in rows_with_ids] == list(range(1, len(rows) + 1))
    assert [row[0] for row in rows_with_ids] == sorted(
        filter(None, keys), reverse=True
    ) + [None] * keys.count(None)
    assert_rows([row[:-1] for row in rows_with_ids], rows)


def test_ids_are_consecutive_across_empty_partitions(spark):
    df = spark.range(100, numPartitions=10).filter("id BETWEEN 25 AND 34 OR id > 95")
    assert_rows(
        assign_ids(df, "number", start=900).select("number"),
        [(n,) for n in range(900, 914)],
    )


@pytest.mark.parametrize("task_rows", [1, 100, 100_000])
def test_median_is_exact_for_any_task_size(spark, task_rows):
    rng = random.Random(2)
    groups = {
        "even": [rng.lognormvariate(0, 3) for _ in range(15_000)],
        "odd": [1 + rng.random() * 1e-9 for _ in range(3001)],
        "two values": [1.0] * 2000 + [3.0] * 2000,
        "copies": [5.0] * 3000 + [rng.uniform(0, 10) for _ in range(2000)],
        "extreme": [float("inf"), -1e300, 2.0],
        "signed": [0.0, -0.0, *(rng.uniform(-1e-30, 1e-30) for _ in range(500))],
        "pair": [1.0, 2.0],
        None: [7.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    medians_df = exact_median(
        create_df(spark, "k string, v double", rows).repartition(5),
        ["k"],
        "v",
        task_rows,
    )
    assert set(collect_tuples(medians_df)) == {
        (key, len(values), statistics.median(values)) for key, values in groups.items()
    }


def random_edges(seed, num_nodes, num_edges):
    return random.Random(seed).sample(
        list(itertools.permutations(range(num_nodes), 2)), num_edges
    )


def test_pagerank_matches_reference_for_multiple_graphs(spark):
    graphs = {
        "web": {edge: 1.0 + sum(edge) for edge in random_edges(3, 12, 20)},
        "pair": {(1, 2): 5.0},
    }
    rows = [
        (name, *edge, weight)
        for name, edges in graphs.items()
        for edge, weight in edges.items()
    ]
    edges_df = create_df(
        spark, "g string, source bigint, target bigint, weight double", rows
    )
    ranks_df = pagerank(edges_df, "g", steps=20)
    assert_rows(
        ranks_df,
        [
            (name, *row)
            for name, edges in graphs.items()
            for row in reference_pagerank(edges, steps=20)
        ],
    )


def test_hop_distances_match_bfs_for_multiple_graphs(spark):
    graphs = {
        "web": random_edges(4, 10, 22),
        "ring": [(n, (n + 1) % 5) for n in range(5)] * 2 + [(0, 0)],
    }
    expected = []
    for name, edges in graphs.items():
        for start in {source for source, _ in edges}:
            hops, queue = {start: 0}, [start]
            for node in queue:
                unvisited = {
                    target for source, target in edges if source == node
                } - hops.keys()
                hops |= dict.fromkeys(unvisited, hops[node] + 1)
                queue += unvisited
            expected += [
                (name, start, node, distance)
                for node, distance in hops.items()
                if distance
            ]
    rows = [(name, *edge) for name, edges in graphs.items() for edge in edges]
    assert_rows(
        hop_distances(
            create_df(spark, "g string, source bigint, target bigint", rows), "g"
        ),
        expected,
    )


@pytest.mark.parametrize("own_baseline", [False, True])
def test_slicing_preserves_supply_scores_for_commodity_with_many_products(
    spark, own_baseline
):
    rng = random.Random(6)
    rows = [
        (f"Soy {n}", date(2024, month, 1), 0, 0, rng.choice([None, 1, 5, 9]))
        for n in range(60)
        for month in (1, 2)
    ]
    schema = "sub_commodity string, report_date date, domestic_consumption int, production int, total_supply double"
    input_dfs = create_df(spark, schema, rows), code_maps(
        spark, supply_contains={"Soy": "Soy"}
    )
    assert_rows(
        score_supply(*input_dfs, own_baseline, task_rows=1),
        collect_tuples(score_supply(*input_dfs, own_baseline)),
    )


def test_connected_components_of_long_chain_star_and_isolated_node(spark):
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(150)] + [
        ("hub0", f"hub{n}") for n in range(1, 100)
    ] * 2
    edges.append(("loner0", "loner0"))
    nodes_by_component = defaultdict(list)
    for node, component in collect_tuples(
        connected_components(create_df(spark, "source string, target string", edges))
    ):
        nodes_by_component[component].append(node)
    sizes = {"chain": 151, "hub": 100, "loner": 1}
    expected = [
        sorted(f"{name}{n}" for n in range(size)) for name, size in sizes.items()
    ]
    assert sorted(map(sorted, nodes_by_component.values())) == expected


@pytest.mark.parametrize("block_size", [1, 4, 100])
def test_correlation_matrix_is_independent_of_block_size(spark, block_size):
    rng = random.Random(5)
    series = {
        f"s{n}": {
            t: rng.gauss(1e6, 1) for t in rng.sample(range(12), rng.randint(3, 12))
        }
        for n in range(9)
    }
    series |= {
        "flat": dict.fromkeys(range(12), 0.1),
        "é": {t: float(t > 10) for t in range(12)},
    }
    expected = []
    for left, right in itertools.combinations(sorted(series), 2):
        common_periods = sorted(series[left].keys() & series[right].keys())
        samples = [[series[name][t] for t in common_periods] for name in (left, right)]
        if len(common_periods) >= 4:
            has_variance = all(len(set(sample)) > 1 for sample in samples)
            expected.append(
                (
                    left,
                    right,
                    len(common_periods),
                    statistics.correlation(*samples) if has_variance else None,
                )
            )
    rows = [
        (name, *point) for name, points in series.items() for point in points.items()
    ]
    df = create_df(spark, "s string, t int, v double", rows)
    assert_rows(correlation_matrix(df, "s", "t", "v", 4, block_size), expected)


@pytest.mark.parametrize(("distinct_points", "clusters"), [(40, 4), (2, 2)])
def test_clustering_converges_from_single_initial_cluster(
    spark, distinct_points, clusters
):
    input_vectors = np.random.default_rng(6).random((distinct_points, 3)).tolist() * 3
    points_df = create_df(
        spark,
        "vector array<double>, cluster bigint",
        [(vector, 0) for vector in input_vectors],
    )
    vectors, labels, distances = map(
        np.array, zip(*collect_tuples(refine_clusters(points_df, k=4)))
    )
    assert sorted(set(labels)) == list(range(clusters))
    centroids = np.array(
        [vectors[labels == cluster_id].mean(axis=0) for cluster_id in range(clusters)]
    )
    assert np.allclose(np.linalg.norm(vectors - centroids[labels], axis=1), distances)
    assert np.allclose(
        np.linalg.norm(vectors[:, None] - centroids, axis=2).min(axis=1),
        distances,
        atol=1e-3,
    )


def test_clustering_rejects_non_finite_points(spark):
    with pytest.raises(ValueError, match="not finite"):
        refine_clusters(
            create_df(
                spark, "vector array<double>, cluster bigint", [([float("nan")], 0)]
            ),
            k=2,
        )
