"""Test source mixing: hand-computed targets, shard-splitting invariants and end-to-end output."""

from collections import Counter

import numpy as np
import pytest

from chokepoint.llm import mixing
from chokepoint.llm.mixing import (
    MixConfig,
    cycling_weights,
    mix_sources,
    permute,
    plan_mix,
    compute_shard_quotas,
    compute_source_targets,
)
from tests.llm.samples import (
    create_corpus_df,
    generate_prose,
    columns_preserved,
    with_edge_case_rows,
)
from tests.support import assert_rows, collect_tuples

SOURCE_TEXT_SCHEMA = "doc_id bigint, text string, source string"


def test_redistributes_excess_until_no_source_exceeds_its_cap():
    sizes = {"a": 890, "b": 100, "c": 10, "d": 0, None: 0}
    weights = {"a": 1, "b": 1, "c": 2, "d": 1}
    assert compute_source_targets(sizes, weights, MixConfig()) == {
        "a": 670,
        "b": 300,
        "c": 30,
        "d": 0,
        None: 0,
    }
    assert compute_source_targets({"a": 10, "b": 90}, {"a": 1}, MixConfig()) == {
        "a": 30,
        "b": 0,
    }
    with pytest.raises(ValueError, match="weights"):
        compute_source_targets(sizes, {"a": -1}, MixConfig())


@pytest.mark.parametrize("shards", [1, 7, 64])
def test_shards_are_balanced_disjoint_and_sum_to_quotas(shards):
    quotas = np.array([5000, 0, 1, 1500, 37])
    offsets, counts = map(
        np.array,
        zip(
            *(
                compute_shard_quotas(quotas, shards, shard, seed=1)
                for shard in range(shards)
            )
        ),
    )
    assert (counts.sum(axis=0) == quotas).all() and (
        offsets == counts.cumsum(axis=0) - counts
    ).all()
    assert np.ptp(counts.sum(axis=1)) <= 1


def test_shard_quota_has_hypergeometric_mean_and_variance():
    samples = [
        compute_shard_quotas(np.array([300, 700]), 4, 2, seed)[1][0]
        for seed in range(1500)
    ]
    assert np.mean(samples) == pytest.approx(75, abs=0.6)
    assert np.var(samples) == pytest.approx(250 * 0.3 * 0.7 * 750 / 999, rel=0.12)


@pytest.mark.parametrize("size", [1, 2, 17, 4096, 5000])
def test_blocks_are_permuted(size):
    permuted = permute(np.arange(size), size, [1, 2]).tolist()
    assert sorted(permuted) == list(range(size)) and (
        size < 17 or permuted != sorted(permuted)
    )


def test_mix_meets_targets_in_balanced_shuffled_shards_regardless_of_partitioning(
    spark,
):
    sources = ["hot"] * 16 + ["mid"] * 3 + [None]
    rows = [(n, "word " * (10 + n % 21), sources[n % 20]) for n in range(2100)]
    docs = create_corpus_df(spark, rows, columns=SOURCE_TEXT_SCHEMA)
    config = MixConfig(shard_words=7000, block_words=50)
    columns = ["shard", "position", "doc_id", "epoch"]
    mixed = sorted(
        collect_tuples(mix_sources(docs, cycling_weights, config).select(columns))
    )
    assert mixed == sorted(
        collect_tuples(
            mix_sources(docs.repartition(7), cycling_weights, config).select(columns)
        )
    )

    words_by_source = Counter()
    words_by_shard = Counter()
    for shard, _, doc_id, _ in mixed:
        words_by_source[rows[doc_id][2]] += 10 + doc_id % 21
        words_by_shard[shard] += 10 + doc_id % 21
    assert words_by_source == pytest.approx(
        {"hot": 16_800, "mid": 18_900, None: 6300}, abs=15
    )
    assert words_by_shard == pytest.approx(dict.fromkeys(range(6), 7000), rel=0.06)
    assert (
        len({row[2:] for row in mixed}) == len({row[:2] for row in mixed}) == len(mixed)
    )
    assert {rows[doc_id][2] for _, _, doc_id, _ in mixed[:40]} == set(sources)


def test_handles_edge_cases_and_column_name_collisions(spark):
    rows = [
        (*row, None)
        for row in with_edge_case_rows([generate_prose(1, 30), generate_prose(2, 40)])
    ]
    extra_columns = ("key", "size", "lot", "target", "_found", "a.b")
    mixed = mix_sources(
        create_corpus_df(
            spark, rows, "shard", "position", *extra_columns, columns=SOURCE_TEXT_SCHEMA
        ),
        {None: 1},
        MixConfig(share=2),
    )
    non_blank_rows = [row for row in rows if (row[1] or "").encode().split()]
    assert_rows(
        mixed.select("doc_id", "text", "source", "epoch"),
        [(*row, n) for row in non_blank_rows for n in (0, 1)],
    )
    assert columns_preserved(mixed, *extra_columns)


@pytest.mark.parametrize("rows", [[], [(1, None, "a")]], ids=["no rows", "no words"])
def test_input_without_words_produces_no_samples(spark, rows):
    doc_sizes, samples = plan_mix(
        create_corpus_df(spark, rows, columns=SOURCE_TEXT_SCHEMA), cycling_weights
    )
    assert_rows(doc_sizes.drop("key"), [(1, 0, 0, 0)] * len(rows))
    assert samples.isEmpty()


def test_rejects_too_many_sources_to_collect(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 2)
    with pytest.raises(ValueError, match="sources"):
        plan_mix(
            create_corpus_df(
                spark,
                [(n, "word", str(n)) for n in range(3)],
                columns=SOURCE_TEXT_SCHEMA,
            ),
            cycling_weights,
        )
