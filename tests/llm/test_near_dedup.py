"""Test near-duplicate grouping against all-pairs Jaccard similarity."""

import itertools
import random

import numpy as np

from chokepoint.llm import near_dedup
from chokepoint.llm.near_dedup import (
    CirculantMinHash,
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.samples import (
    create_corpus_df,
    generate_prose,
    columns_preserved,
    with_edge_case_rows,
    generate_words,
)
from tests.support import assert_rows


def reference_duplicate_groups(rows):
    def extract_shingles(text):
        words = (text or "").encode().lower().split()
        return (
            {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
            if words
            else set()
        )

    shingle_sets = [(doc_id, extract_shingles(text)) for doc_id, text in rows]
    group_ids = {doc_id: doc_id for doc_id, _ in rows}
    for (id_a, a), (id_b, b) in itertools.combinations(
        [row for row in shingle_sets if row[0] is not None and row[1]], 2
    ):
        intersection_size = len(a & b)
        if 100 * intersection_size >= 75 * (len(a) + len(b) - intersection_size):
            low, high = sorted((group_ids[id_a], group_ids[id_b]))
            group_ids = {
                doc_id: low if label == high else label
                for doc_id, label in group_ids.items()
            }
    return [
        (doc_id, len(shingles), group_ids[doc_id], group_ids[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    ]


def test_minhash_uses_circular_shifts_of_one_permutation_and_estimates_jaccard():
    minhash = CirculantMinHash(coordinates=2000, bits=16, seed=3)
    shingles = np.random.default_rng(0).integers(0, 2**64, 400, dtype=np.uint64)
    permutation = minhash.shifted[: 2**16, 0]
    indices = minhash.scatter[shingles >> 48]
    assert sorted(permutation) == sorted(minhash.scatter) == list(range(2**16))
    assert list(minhash.signature(shingles)[:50]) == [
        np.roll(permutation, -k)[indices].min() for k in range(50)
    ]
    assert (
        abs(
            np.mean(
                minhash.signature(shingles[:350]) == minhash.signature(shingles[50:])
            )
            - 0.75
        )
        < 0.04
    )


def test_handles_edge_cases_threshold_boundary_and_transitive_matches(spark):
    unique_words = [f"w{n}" for n in range(400)]
    texts = [
        generate_prose(1, 80),
        generate_prose(1, 80).upper().replace(" ", "\t"),
        "Few words",
        "few  WORDS",
        "few words more",
        "É",
        "é",
        "",
    ]
    # The first text of each pair has 100 shingles. The second shares 75 (at the threshold) or 74 (just below it).
    texts += [
        " ".join(unique_words[:104]),
        " ".join(unique_words[:79]),
        " ".join(unique_words[200:304]),
        " ".join(unique_words[200:278]),
    ]
    texts += [
        " ".join(generate_words("chain", 300)[start : start + 100])
        for start in (50, 0, 30, 10, 40, 20, 60)
    ]
    rows = with_edge_case_rows(texts)
    expected = reference_duplicate_groups(rows)
    assert [is_kept for *_, is_kept in expected[8:19]] == [
        True,
        False,
        True,
        True,
        True,
    ] + [False] * 6
    assert_rows(
        find_near_duplicates(
            create_corpus_df(spark, rows, "size", "component", "kept", "digest")
        ),
        expected,
    )


def test_small_tiles_find_all_borderline_matches_in_large_buckets(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "TILE_SHINGLES", 1000)
    rng = random.Random(4)
    base_words = generate_words(0, 120)
    rows = [
        (
            doc_id,
            " ".join(
                f"own{doc_id}" if rng.random() < 0.035 else word for word in base_words
            ),
        )
        for doc_id in range(150)
    ]
    expected = reference_duplicate_groups(rows)
    assert 20 < sum(is_kept for *_, is_kept in expected) < 130
    assert_rows(
        find_near_duplicates(
            create_corpus_df(spark, rows), SimilarityConfig(bands=12, band_rows=1)
        ),
        expected,
    )


def test_duplicates_and_shared_passages_need_only_one_pivot_per_bucket(
    spark, monkeypatch
):
    monkeypatch.delattr(near_dedup, "_tile_links")
    texts = [
        f"{generate_prose(1, 100)} {generate_prose(n, 30, 'bb')}" for n in range(200)
    ]
    texts += [generate_prose(2, 100)] * 200 + [
        f"{generate_prose(2, 100)} copy {n}" for n in range(200)
    ]
    deduplicated = drop_near_duplicates(
        create_corpus_df(spark, enumerate(texts), "kept", "a.b")
    )
    assert_rows(deduplicated.select("doc_id", "text"), enumerate(texts[:201]))
    assert columns_preserved(deduplicated, "kept", "a.b")


def test_empty_input_returns_no_rows(spark):
    assert_rows(find_near_duplicates(create_corpus_df(spark, [])), [])
