"""Hamming similarity join on 64-bit fingerprints using anchor points (Afrati et al., 2012).

Anchors are the codewords of a covering code: every point is within the covering radius of one, its
home anchor. Each point is replicated to all anchors within that radius plus the threshold, which
include the home anchors of all its neighbours. Each anchor then compares its home points (the
``residents`` column) with all candidates replicated to it (the ``visitors`` column).

Covering all 64 bits would require thousands of replicas. However, fingerprints that differ in ``d``
bits differ in at most ``d // 2`` bits in one of their halves. Each half is therefore covered with
that threshold, using the perfect Hamming code of length 31 (radius 1, 2^26 codewords). Up to
``d = 3``, a fingerprint has 31 replicas on average. There are no false negatives.
"""

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talkmart.llm.workers import ship_package
from talkmart.operators.relational.skew import lookup_join
from talkmart.sources.scratch import materialize

# Approximate maximum size of each of a tile's two arrays (home points and candidates).
TILE_SIZE = 1024

_CODE_LENGTH = 31
_COVERING_RADIUS = 1


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return edges ``(one, other)`` that connect fingerprints within ``max_distance`` bits.

    ``fingerprints`` must have one column of distinct integers. Skewed anchors are split into tiles
    that are compared independently. Each tile emits a spanning forest, which has fewer edges than
    fingerprints but gives the same connected components as emitting all matching pairs.
    """

    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _replicate_to_anchors(batch[0].to_numpy(), max_distance // 2)

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tiles = zip(
                *(column.to_numpy(zero_copy_only=False) for column in batch.columns)
            )
            forests = [_build_spanning_forest(*tile, max_distance) for tile in tiles]
            yield pa.record_batch(
                list(np.concatenate(forests, axis=1)), ["one", "other"]
            )

    ship_package(fingerprints.sparkSession)
    replicas = materialize(
        fingerprints.mapInArrow(
            replicate, "anchor bigint, fingerprint bigint, at_home boolean"
        )
    )
    return _build_tiles(replicas, tile_size).mapInArrow(
        compare_tiles, "one bigint, other bigint"
    )


def _compute_syndromes(points: np.ndarray) -> np.ndarray:
    """Compute each point's syndrome: the XOR of its 1-based set bit positions (0 for codewords)."""
    syndromes = np.zeros_like(points)
    for bit in range(_CODE_LENGTH):
        syndromes ^= (points >> bit & 1) * (bit + 1)
    return syndromes


@cache
def _build_anchor_flip_masks(reach: int) -> list[np.ndarray]:
    """Return, per syndrome, all XOR masks of up to ``reach`` set bits that yield a codeword."""
    bits = [1 << position for position in range(_CODE_LENGTH)]
    masks = np.array(
        [sum(combo) for size in range(reach + 1) for combo in combinations(bits, size)]
    )
    syndromes = _compute_syndromes(masks)
    return [masks[syndromes == syndrome] for syndrome in range(_CODE_LENGTH + 1)]


def _replicate_to_anchors(
    fingerprints: np.ndarray, threshold: int
) -> Iterator[pa.RecordBatch]:
    for half in (0, 1):
        points = fingerprints >> 32 * half & (1 << _CODE_LENGTH) - 1
        syndromes = _compute_syndromes(points)
        for syndrome, masks in enumerate(
            _build_anchor_flip_masks(_COVERING_RADIUS + threshold)
        ):
            indices = np.flatnonzero(syndromes == syndrome)
            yield pa.record_batch(
                {
                    "anchor": (points[indices, None] ^ masks).ravel() << 1 | half,
                    "fingerprint": np.repeat(fingerprints[indices], len(masks)),
                    "at_home": np.tile(
                        np.bitwise_count(masks) <= _COVERING_RADIUS, len(indices)
                    ),
                }
            )


def _build_tiles(replicas: DataFrame, tile_size: int) -> DataFrame:
    """Group replicas into tiles of home points (``residents``) and candidates (``visitors``).

    Home points are also candidates. An anchor's tiles form a grid: each home point is replicated
    across one grid row and each candidate across one grid column, so every such pair shares a tile.
    """

    def count_buckets(count: Column) -> Column:
        return F.ceil(count / tile_size).cast("int")

    def assign_tiles(is_home: bool, hash_axis: str, replicate_axis: str) -> Column:
        def build_assignment(index: Column) -> Column:
            coords = {
                hash_axis: F.pmod(F.hash("fingerprint"), hash_axis),
                replicate_axis: index,
            }
            tile = (coords["rows"].alias("row"), coords["columns"].alias("column"))
            return F.struct(*tile, F.lit(is_home).alias("resides"))

        return F.transform(
            F.sequence(F.lit(0), F.col(replicate_axis) - 1), build_assignment
        )

    grids = (
        replicas.groupBy("anchor")
        .agg(F.count_if("at_home").alias("residents"), F.count("*").alias("visitors"))
        .filter("residents > 0 AND visitors > 1")
        .select(
            "anchor",
            count_buckets(F.col("residents")).alias("rows"),
            count_buckets(F.col("visitors")).alias("columns"),
        )
    )
    candidate_tiles = assign_tiles(False, hash_axis="columns", replicate_axis="rows")
    home_tiles = assign_tiles(True, hash_axis="rows", replicate_axis="columns")
    assignments = lookup_join(
        replicas, grids, ["anchor"], spread_by=["fingerprint"]
    ).select(
        "anchor",
        "fingerprint",
        F.inline(
            F.when(F.col("at_home"), F.concat(candidate_tiles, home_tiles)).otherwise(
                candidate_tiles
            )
        ),
    )
    return (
        assignments.groupBy("anchor", "row", "column")
        .agg(
            F.expr("collect_list(fingerprint) FILTER (WHERE resides) AS residents"),
            F.expr("collect_list(fingerprint) FILTER (WHERE NOT resides) AS visitors"),
        )
        .select("residents", "visitors")
    )


def _build_spanning_forest(
    home_points: np.ndarray, candidates: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return a 2 x N array of edges from a tile's fingerprints to their component's minimum."""
    distances = np.bitwise_count((home_points[:, None] ^ candidates).view(np.uint64))
    rows, columns = np.nonzero((distances <= max_distance) & (distances > 0))
    if not len(rows):
        return np.empty((2, 0), np.int64)
    nodes, edges = np.unique(
        (home_points[rows], candidates[columns]), return_inverse=True
    )
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (edges[0] != edges[1]).any():
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
    return np.stack((nodes, nodes[roots]))[:, nodes != nodes[roots]]
