"""Test that the packed self-join links exactly the entries whose key occurred earlier, at any shuffle depth."""

import random
from collections import defaultdict

import pytest

from chokepoint.llm.key_join import build_entries, link_equal_keys
from tests.support import create_df, collect_tuples


@pytest.mark.parametrize(
    ("group_entries", "fan_out"), [(1 << 20, 512), (100, 16), (100, 4)], ids=[1, 2, 3]
)
def test_links_duplicate_keys_to_earlier_entries_at_each_shuffle_depth(
    spark, group_entries, fan_out
):
    rng = random.Random(1)
    key_pool = [rng.getrandbits(64) - 2**63 for _ in range(2000)]
    keys = {
        (n // 3 - 500, n % 3): (
            key_pool[0] if rng.random() < 1 / 3 else rng.choice(key_pool)
        )
        for n in range(3000)
    }
    df = create_df(
        spark,
        "key bigint, doc_id bigint, part bigint",
        [(key, *pos) for pos, key in keys.items()],
    )

    def extract_entries(batch):
        for start in range(0, len(batch), 50):
            yield build_entries(
                *(column.to_numpy() for column in batch.slice(start, 50).columns)
            )

    links = collect_tuples(
        link_equal_keys(
            df.repartition(5), extract_entries, len(keys), group_entries, fan_out
        )
    )
    positions_by_key = defaultdict(list)
    for pos in sorted(keys):
        positions_by_key[keys[pos]].append(pos)
    assert sorted(link[:2] for link in links) == sorted(
        pos for group in positions_by_key.values() for pos in group[1:]
    )
    assert all(
        link[2:] < link[:2] and keys[link[2:]] == keys[link[:2]] for link in links
    )
