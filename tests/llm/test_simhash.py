from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64
from xxhash import xxh64_intdigest

from feedmill.llm import simhash
from feedmill.operators.frames import create_literal_df
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_FRAGMENTS,
    documents,
    generate_random_texts,
    generate_prose,
    with_edge_case_rows,
)
from tests.support import assert_rows


def to_signed_int64(bits):
    return (bits + 2**63) % 2**64 - 2**63


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 3, 1)) if words else []
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + 4]), seed=42)
        for start in shingle_starts
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return to_signed_int64(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


def reference_clusters(fingerprints, max_distance):
    clusters = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for left, right in combinations(clusters, 2):
        if (
            (left ^ right) % 2**64
        ).bit_count() <= max_distance and right not in clusters[left]:
            merged = clusters[left] | clusters[right]
            clusters |= dict.fromkeys(merged, merged)
    return clusters


@pytest.fixture(scope="module")
def docs():
    rng, texts = Random(3), []
    for _ in range(6):
        words = generate_prose(rng, 300).split()
        for _ in range(12):
            words[rng.randrange(len(words))] = "changed"
            texts.append(rng.choice([" ", "\t\n"]).join(words))
    return with_edge_case_rows(
        [*texts, texts[5].upper(), *generate_random_texts(EDGE_CASE_FRAGMENTS, 60, 12)],
        "a b c " * 25_000,
    )


def test_components_match_all_pairs_comparison(spark, docs):
    rows = [
        (doc_id, reference_simhash(text)) for doc_id, text in docs if doc_id is not None
    ]
    clusters = reference_clusters([fp for _, fp in rows], 4)
    assert max(map(len, clusters.values())) > 4
    expected = [
        (
            doc_id,
            fp,
            min(other_id for other_id, other_fp in rows if other_fp in clusters[fp]),
        )
        for doc_id, fp in rows
    ]
    assert_rows(simhash.simhash_components(documents(spark, docs)), expected)


def test_deduplication_keeps_one_row_per_component(spark, docs):
    deduplicated_rows = simhash.drop_near_duplicates(documents(spark, docs)).collect()
    clusters = reference_clusters(
        [simhash.compute_simhash((text or "").encode()) for _, text in docs], 4
    )
    cluster_ids = [
        min(clusters[simhash.compute_simhash((row.text or "").encode())])
        for row in deduplicated_rows
    ]
    assert sorted(cluster_ids) == sorted(set(map(min, clusters.values())))
    assert all(
        row[:2] in docs and row[2:] == ("given",) * len(CONFLICTING_COLUMNS)
        for row in deduplicated_rows
    )


@pytest.mark.parametrize(("max_distance", "slice_points"), [(4, 8), (0, 512), (6, 512)])
def test_splitting_skewed_cells_preserves_clusters(spark, max_distance, slice_points):
    rng, fingerprints = Random(max_distance), set()
    for centre in (0, -1, *(rng.getrandbits(64) for _ in range(80))):
        for _ in range(3 if centre else 500):
            flipped_bits = rng.sample(range(64), rng.randint(2, 5) if centre else 4)
            fingerprints.add(
                to_signed_int64(centre ^ sum(1 << bit for bit in flipped_bits))
            )
    # These fingerprints differ only within segments, so they all have the same embedding.
    fingerprints |= {
        sum(rng.choice((1, 2)) << 2 * segment for segment in range(16))
        for _ in range(150)
    }
    fingerprints_df = create_literal_df(spark, "fingerprint long", zip(fingerprints))
    assert_rows(
        simhash.group_fingerprints(fingerprints_df, max_distance, slice_points),
        [
            (fingerprint, min(cluster))
            for fingerprint, cluster in reference_clusters(
                fingerprints, max_distance
            ).items()
        ],
    )


def test_dissimilar_fingerprints_in_skewed_cell_are_split_without_replication(spark):
    rng = Random(1)
    fingerprints = {
        to_signed_int64(sum(rng.choice((1, 2)) << 2 * segment for segment in range(32)))
        for _ in range(1000)
    }
    tiles_df = simhash.tile_points(
        create_literal_df(spark, "fingerprint long", zip(fingerprints)), 4, 32
    )
    n_rows, max_tile_size = (
        tiles_df.groupBy("tile").count().agg(F.sum("count"), F.max("count")).first()
    )
    assert n_rows == len(fingerprints) * len(simhash.build_grid_masks(4))
    assert max_tile_size <= 4


def test_any_four_segments_are_excluded_by_at_least_one_grid_mask():
    masks = simhash.build_grid_masks(4)
    for segments in combinations(range(32), 4):
        changed_bits = sum(3 << 2 * segment for segment in segments)
        assert any(not mask & changed_bits for mask in masks)


def test_single_shingle_simhash_matches_spark_xxhash64(spark):
    (expected,) = spark.range(1).select(xxhash64(lit("two wÖrds"))).first()
    assert simhash.compute_simhash(" Two\vwÖrds".encode()) == expected


def test_empty_input_returns_no_components(spark):
    assert simhash.simhash_components(documents(spark, [])).isEmpty()
