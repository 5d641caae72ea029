from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from feedmill.llm.arrays import flatten_bytes
from feedmill.llm.hashing import HashIndex, row_hashes, hash_words
from feedmill.llm.parcels import read_all_rows, partition_by_shard


@pytest.mark.parametrize("size", [0, 1, 7, 50_000])
@pytest.mark.parametrize("hashed", [row_hashes, np.copy])
def test_hash_index_matches_counter_despite_slot_collisions(size, hashed):
    keys = hashed(np.random.default_rng(1).integers(-size, size + 1, size))
    lookup_keys = hashed(np.arange(-size - 2, size + 3))
    index = HashIndex(keys)
    counts = Counter(keys.tolist())
    positions = index.find(lookup_keys)
    distinct = index.distinct()
    matched_keys = [keys[i] if i != -1 else None for i in positions]
    assert matched_keys == [
        key if key in counts else None for key in lookup_keys.tolist()
    ]
    totals = index.sums(np.ones(size, np.int64))[distinct]
    assert sorted(zip(keys[distinct], totals)) == sorted(counts.items())


def test_word_hash_depends_on_every_byte_and_ignores_adjacent_words():
    words = ["", "\0", *("a" * n for n in range(1, 40)), "é" * 50_000]
    words += ["a" * i + "b" + "a" * (n - i) for n in range(40) for i in range(n + 1)]
    data, offsets = flatten_bytes(pa.array(words + words[::-1]))
    hashes = hash_words(data, offsets[:-1], offsets[1:]).tolist()
    assert hashes == hashes[::-1]
    assert len(set(hashes)) == len(words)


def test_partition_by_shard_round_trips_rows_in_stable_order():
    rng = np.random.default_rng(2)
    boundary_values = [
        0,
        1,
        2**16,
        2**24 - 2,
        2**24 - 1,
        2**24,
        -1,
        2**63 - 1,
        -(2**63),
    ]
    rows = rng.choice(boundary_values, (3, 2000))
    shards = rng.integers(0, 700, 2000)
    expected = rows[:, np.argsort(shards, kind="stable")]
    assert np.array_equal(
        read_all_rows(partition_by_shard(shards, 0, rows), 0, 3), expected
    )
