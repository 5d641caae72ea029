"""SimHash near-duplicate detection, using a range join on the bit counts of fingerprint segments.

A fingerprint is embedded as the number of set bits in each of its 32 two-bit segments. Flipping a
bit changes one count by one, so the Manhattan distance between two points is a lower bound on their
Hamming distance. Longer segments would prune less, as their counts concentrate around the mean.

The range join buckets points into unit grids over projections of that space. Points within distance
`r` differ in at most `r` coordinates, and the projections are chosen so that any `r` coordinates are
excluded by at least one of them (Pagh, "Locality-sensitive Hashing without False Negatives", 2016).
Such points therefore share a cell in at least one grid, so there are no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from feedmill.llm.arrays import find_run_offsets
from feedmill.llm.corpus import row_key
from feedmill.llm.tasks import map_batches, map_texts
from feedmill.operators.components import connected_components
from feedmill.operators.frames import skew_safe_join, materialize_as_table

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
SHINGLES_PER_STEP = 2**16 - 1

NUM_SEGMENTS = 32
LOW_BITS_MASK = 0x5555555555555555
SLICE_POINTS = 512
SAMPLES_PER_SLICE = 16


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the bitwise strict majority of the shingle hashes as a signed 64-bit integer."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = len(words) - width + 1
    for _ in range(0, num_shingles, SHINGLES_PER_STEP):
        block = np.fromiter(islice(hashes, SHINGLES_PER_STEP), np.uint64)
        bit_counts += (
            np.unpackbits(block.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int(np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0])


def build_grid_masks(max_distance: int) -> list[int]:
    """Return one signed 64-bit mask per grid, selecting the segments in its projection.

    Segments get non-zero labels of `r + 1` bits, and grid `g` selects those where `label & g` has
    odd parity. For any `r` labels, some `g` has even parity with all of them.
    """
    num_grids = 2 ** (max_distance + 1) - 1
    labels = [segment * 1_000_003 % num_grids + 1 for segment in range(NUM_SEGMENTS)]
    masks = [
        sum(
            3 << 2 * segment
            for segment, label in enumerate(labels)
            if (label & g).bit_count() % 2
        )
        for g in range(1, num_grids + 1)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _encode_segment_counts(bits: Column) -> Column:
    """Encode each segment's bit count in unary, so Manhattan distance is the popcount of an XOR."""
    high = shiftright(bits, 1).bitwiseAND(LOW_BITS_MASK)
    low = bits.bitwiseAND(LOW_BITS_MASK)
    return shiftleft(high.bitwiseAND(low), 1).bitwiseOR(high).bitwiseOR(low)


def _cells(points: DataFrame, max_distance: int) -> DataFrame:
    """Assign each point a `cell` (by segment counts) and a `subcell` (by exact bits) per grid."""
    exploded = points.withColumn(
        "grid", explode(lit(np.array(build_grid_masks(max_distance))))
    )
    bits = col("fingerprint").bitwiseAND(col("grid"))
    cell = xxhash64("grid", _encode_segment_counts(bits))
    return exploded.select(
        cell.alias("cell"), xxhash64(cell, bits).alias("subcell"), "fingerprint"
    )


def tile_points(
    points: DataFrame, max_distance: int, points_per_slice: int
) -> DataFrame:
    """Bucket points into bounded-size tiles so that every pair within `max_distance` shares one.

    A grid can separate a few million unrelated points, so with billions every cell is oversized.
    An oversized cell is split into its subcells, which neither replicates points nor loses matches:
    in the grid that excludes the segments where two points differ, they also share a subcell. A
    subcell that is still oversized is hash-partitioned into slices, and each pair of slices forms a
    tile. Sampling only determines which cells are oversized and their slice counts; all points are
    assigned to tiles.
    """
    sample_modulus = max(points_per_slice // SAMPLES_PER_SLICE, 1)
    sample = _cells(
        points.filter(pmod(F.hash("fingerprint"), lit(sample_modulus)) == 0),
        max_distance,
    )
    cell_sizes = (
        sample.selectExpr("stack(2, cell, subcell) AS cell").groupBy("cell").count()
    )
    slice_counts = cell_sizes.select(
        "cell", ceil(col("count") * sample_modulus / points_per_slice).alias("slices")
    )
    oversized_cells = materialize_as_table(slice_counts.filter("slices > 2"))
    coarse_cells = _cells(points, max_distance).join(oversized_cells, "cell", "left")
    cells = coarse_cells.selectExpr(
        "if(slices IS NULL, cell, subcell) AS cell", "fingerprint"
    )
    cells = cells.join(oversized_cells, "cell", "left")
    num_slices = coalesce("slices", lit(1))
    slice_id = pmod(xxhash64("fingerprint"), num_slices)
    replicated = cells.withColumn(
        "other", explode(sequence(lit(0).cast("long"), num_slices - 1))
    )
    tile = xxhash64("cell", least(slice_id, "other"), greatest(slice_id, "other"))
    return replicated.select(tile.alias("tile"), "fingerprint")


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union each pair's components and map every index to the lowest index in its component."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _link_tiles(rows: np.ndarray, max_distance: int) -> list[np.ndarray]:
    """Return edges connecting each tile's near-duplicates: at most one per point, not all pairs."""
    tiles, bits, counts = rows.view(np.uint64)
    offsets = find_run_offsets(tiles)
    tile_ends = np.repeat(offsets[1:], np.diff(offsets))
    roots = np.arange(len(tiles))
    active = np.arange(len(tiles))
    gap = 1
    while len(active := active[active + gap < tile_ends[active]]):
        candidates = active[
            np.bitwise_count(counts[active] ^ counts[active + gap]) <= max_distance
        ]
        matches = candidates[
            np.bitwise_count(bits[candidates] ^ bits[candidates + gap]) <= max_distance
        ]
        roots = _union_components(roots, matches, matches + gap)
        gap += 1
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return [rows[1, non_roots], rows[1, roots[non_roots]]]


def _link_partition(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    pending_rows = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [pending_rows, [column.to_numpy() for column in batch.columns]]
        )
        last_tile_start = np.searchsorted(rows[0], rows[0, -1])
        yield _link_tiles(rows[:, :last_tile_start], max_distance)
        pending_rows = rows[:, last_tile_start:]
    yield _link_tiles(pending_rows, max_distance)


def group_fingerprints(
    points: DataFrame,
    max_distance: int = MAX_DISTANCE,
    points_per_slice: int = SLICE_POINTS,
) -> DataFrame:
    """Add `group`, the minimum fingerprint in each row's connected component.

    Input `fingerprint` values must be distinct.
    """
    tiles = tile_points(points.select("fingerprint"), max_distance, points_per_slice)
    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile")
    embedded = sorted_tiles.withColumn(
        "counts", _encode_segment_counts(col("fingerprint"))
    )
    edges = map_batches(
        embedded, partial(_link_partition, max_distance), "one long, other long"
    )
    groups = connected_components(edges).toDF("fingerprint", "group")
    grouped = points.join(groups, "fingerprint", "left")
    return grouped.withColumn("group", coalesce("group", "fingerprint"))


def _fingerprint_and_group(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints, and each distinct fingerprint's minimum row key and group."""

    def fingerprint_batch(texts: pa.Array) -> list:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return [[compute_simhash(text, shingle_words) for text in encoded]]

    keyed_docs = docs.select(row_key().alias("row"), "text")
    rows = materialize_as_table(
        map_texts(keyed_docs, fingerprint_batch, "fingerprint long", ["row"])
    )
    points = materialize_as_table(
        rows.groupBy("fingerprint").agg(F.min("row").alias("row"))
    )
    return rows, group_fingerprints(points, max_distance)


def simhash_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, 64-bit `fingerprint` and `component_id`.

    Words are split on ASCII whitespace with A-Z lowercased. Text shorter than a shingle counts as
    one shingle; null or blank text has fingerprint zero and is matched like any other. Documents
    are connected if their fingerprints differ in at most `max_distance` bits, and `component_id` is
    the minimum `doc_id` in the connected component. Duplicate rows are preserved, and rows sharing
    an id are fingerprinted independently. Rows with a null id are dropped. Empty input returns no
    rows, and other columns are ignored.

    Fingerprints are deduplicated before the join, and no text is shuffled.
    """
    rows, points = _fingerprint_and_group(
        docs.filter("doc_id IS NOT NULL"), shingle_words, max_distance
    )
    points = materialize_as_table(points)
    component_ids = points.groupBy("group").agg(
        F.min("row.doc_id").alias("component_id")
    )
    components = skew_safe_join(points, component_ids, ["group"]).select(
        "fingerprint", "component_id"
    )
    joined = skew_safe_join(rows, components, ["fingerprint"])
    return joined.select("row.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate to one unchanged row per component, keeping the smallest id (nulls first)."""
    _, points = _fingerprint_and_group(docs, shingle_words, max_distance)
    canonical_keys = (
        points.groupBy("group").agg(F.min("row").alias("row")).select("row")
    )
    keyed_docs = docs.select(row_key().alias("row"), struct("*").alias("document"))
    canonical_docs = skew_safe_join(keyed_docs, canonical_keys, ["row"], "left_semi")
    row_number = F.row_number().over(Window.partitionBy("row").orderBy("row"))
    return (
        canonical_docs.withColumn("copy", row_number)
        .filter("copy = 1")
        .select("document.*")
    )
