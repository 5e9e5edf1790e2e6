"""Exact silhouette scores for selected points (*anchors*), using their distances to all points.

Anchors and points are each hash-partitioned into blocks of bounded size. Each task processes one
pair of blocks (a *tile*) and returns one sum per anchor and cluster, so point pairs are never
materialized as rows. The cost is O(anchors * points): quadratic if every point is an anchor, and
linear for a sample of anchors, whose mean is reported with a standard error. If every point is an
anchor, each pair of blocks is processed only once and each distance is reused for both points.
"""

import math
from collections.abc import Sequence
from itertools import product
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each row is shuffled once per block it is paired with, so blocks are as large as a task can hold.
BLOCK_ROWS = 200_000

# A block holds one sum per row and cluster, so many clusters reduce its size, down to a minimum.
_SUMS_PER_BLOCK = 600_000
_MIN_BLOCK_ROWS = 10_000
# Minimum anchor block size when splitting blocks to use otherwise idle cores.
_MIN_ANCHORS = 500
_TILES_PER_CORE = 4
# Sized so that the distance matrix between two chunks fits in the CPU cache.
_CHUNK_ROWS = 256
# Dot-product distances are accurate to 11 digits down to this fraction of the vector norms.
_CLOSE_THRESHOLD = 0.01


def sample_anchors(
    points: DataFrame, key_col: str, sample_size: int, seed: int
) -> DataFrame:
    """Draw a simple random sample that is deterministic given the keys and the seed."""
    return points.orderBy(F.md5(F.concat_ws(":", F.lit(seed), key_col))).limit(
        sample_size
    )


def point_silhouettes(
    points: DataFrame,
    features: Sequence[str],
    label_col: str,
    key_col: str,
    anchors: DataFrame | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each anchor's key, label, ``own_distance``, ``other_distance`` and ``silhouette``.

    ``points`` must be materialized, free of nulls and unique on ``key_col``. ``anchors`` is a
    materialized subset and defaults to all points. The distances are the mean Euclidean distances
    to the rest of the anchor's cluster and to the nearest other cluster. An anchor in a singleton
    cluster has a null ``own_distance`` and scores 0. An anchor with both distances 0 also scores 0.
    The silhouette is null if there is only one cluster.
    """

    def assemble_features(df: DataFrame) -> DataFrame:
        point = F.array(*features).cast("array<double>")
        return df.select(key_col, label_col, point).toDF("key", "label", "point")

    num_points, num_clusters = points.agg(
        F.count("*"), F.count_distinct(label_col)
    ).first()
    block_rows = min(
        block_rows, max(_SUMS_PER_BLOCK // max(num_clusters, 1), _MIN_BLOCK_ROWS)
    )
    if anchors is None:
        tiles = _symmetric_tiles(assemble_features(points), num_points, block_rows)
    else:
        tiles = _anchor_tiles(
            assemble_features(points),
            assemble_features(anchors),
            num_points,
            block_rows,
        )
    sums = _distance_sums(tiles, mutual=anchors is None)
    is_own_cluster = F.col("cluster") == F.col("label")
    mean_distances = (
        sums.groupBy("key", "label", "cluster")
        .agg(
            F.try_divide(
                F.sum("distance"), F.sum("members") - is_own_cluster.cast("int")
            ).alias("mean")
        )
        .groupBy(F.col("key").alias(key_col), F.col("label").alias(label_col))
        .agg(
            F.min(F.when(is_own_cluster, F.col("mean"))).alias("own_distance"),
            F.min(F.when(~is_own_cluster, F.col("mean"))).alias("other_distance"),
        )
    )
    intra_dist = F.col("own_distance")
    inter_dist = F.col("other_distance")
    score = F.zeroifnull(
        F.try_divide(inter_dist - intra_dist, F.greatest(intra_dist, inter_dist))
    )
    return mean_distances.withColumn(
        "silhouette", F.when(inter_dist.isNotNull(), score)
    )


def summarize_silhouettes(silhouettes: DataFrame, num_points: int) -> DataFrame:
    """Return one row with ``points``, ``anchors``, mean ``silhouette`` and ``standard_error``.

    The standard error assumes sampling without replacement, so it is 0 if every point is an anchor.
    """
    num_anchors = F.count("*")
    variance = F.var_samp("silhouette") * F.try_divide(
        num_points - num_anchors, num_anchors * num_points
    )
    return silhouettes.agg(
        F.lit(num_points).cast("bigint").alias("points"),
        num_anchors.alias("anchors"),
        F.avg("silhouette").alias("silhouette"),
        F.sqrt(variance).alias("standard_error"),
    )


def _symmetric_tiles(points: DataFrame, num_points: int, block_rows: int) -> DataFrame:
    """Build a tile per block pair, including self-pairs, with the lower block as the anchors."""
    num_cores = points.sparkSession.sparkContext.defaultParallelism
    parallel_blocks = min(
        math.isqrt(2 * _TILES_PER_CORE * num_cores), num_points // _MIN_ANCHORS
    )
    num_blocks = max(math.ceil(num_points / block_rows), parallel_blocks, 1)
    own_block = F.col("own")
    other_block = F.col("other")
    low = F.least(own_block, other_block)
    high = F.greatest(own_block, other_block)
    paired = points.select(
        "*",
        _block_id(num_blocks).alias("own"),
        _explode_block_ids(num_blocks).alias("other"),
    )
    tiles = paired.select(
        *points.columns,
        (own_block == low).alias("is_anchor"),
        (own_block == high).alias("is_member"),
        (high * (high + 1) / 2 + low).cast("int").alias("tile"),
    )
    return _repartition_by_tile(tiles, num_blocks * (num_blocks + 1) // 2)


def _anchor_tiles(
    points: DataFrame, anchors: DataFrame, num_points: int, block_rows: int
) -> DataFrame:
    """Union anchors and points, replicating rows into a tile per anchor block and point block."""
    spark = points.sparkSession
    num_anchors = anchors.count()
    grid_cols = max(math.ceil(num_points / block_rows), 1)
    parallel_blocks = min(
        spark.sparkContext.defaultParallelism // grid_cols, num_anchors // _MIN_ANCHORS
    )
    grid_rows = max(math.ceil(num_anchors / block_rows), parallel_blocks, 1)
    sides = (
        anchors.select(
            "*", F.lit(True), _block_id(grid_rows), _explode_block_ids(grid_cols)
        ),
        points.select(
            "*", F.lit(False), _explode_block_ids(grid_rows), _block_id(grid_cols)
        ),
    )
    paired = DataFrame.union(*sides).toDF(*points.columns, "is_anchor", "row", "column")
    tiles = paired.select(
        *points.columns,
        "is_anchor",
        (~F.col("is_anchor")).alias("is_member"),
        (F.col("row") * grid_cols + F.col("column")).cast("int").alias("tile"),
    )
    return _repartition_by_tile(tiles, grid_rows * grid_cols)


def _block_id(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("key"), num_blocks)


def _explode_block_ids(num_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))


def _repartition_by_tile(tiles: DataFrame, num_tiles: int) -> DataFrame:
    # Use one partition per tile. Spark would otherwise coalesce small partitions regardless of
    # compute cost, and hash partitioning would give some tasks several tiles and others none.
    return tiles.repartitionById(num_tiles, "tile")


def _distance_sums(tiles: DataFrame, mutual: bool) -> DataFrame:
    """Return the ``distance`` sum and ``members`` count per tile, anchor and ``cluster``.

    If ``mutual`` is set, also return the sums from each tile's non-anchor members to its anchors.
    """

    # These helpers are nested so they are pickled by value: executors may not have this package.
    def get_coordinates(table: pa.Table) -> np.ndarray:
        return (
            table["point"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
        )

    def build_block(table: pa.Table, centre: np.ndarray) -> SimpleNamespace:
        """Chunk rows by cluster and distance from the centre, so few chunks have close points."""
        labels = table["label"].combine_chunks().dictionary_encode()
        x, codes = get_coordinates(table), labels.indices.to_numpy()
        sq_norms = ((x - centre) ** 2).sum(axis=1)
        order = np.lexsort((sq_norms, codes))
        x, codes, sq_norms, ones = (
            x[order],
            codes[order],
            sq_norms[order],
            np.ones(len(x)),
        )
        # The dot product left[a] @ right[b] is |a|^2 + |b|^2 - 2ab, the squared distance.
        left = np.column_stack([sq_norms, ones, -2 * (x - centre)])
        right = np.column_stack([ones, sq_norms, x - centre])
        slices = (
            slice(start, start + _CHUNK_ROWS) for start in range(0, len(x), _CHUNK_ROWS)
        )
        chunks = [
            SimpleNamespace(
                rows=rows,
                x=x[rows].T.copy(),
                left=left[rows],
                right=right[rows].T.copy(),
                nearest=math.sqrt(sq_norms[rows].min()),
                farthest=math.sqrt(sq_norms[rows].max()),
                clusters=slice(codes[rows][0], codes[rows][-1] + 1),
                membership=np.equal.outer(codes[rows], np.unique(codes[rows])).astype(
                    float
                ),
            )
            for rows in slices
        ]
        keys_and_labels = table.select(["key", "label"]).take(order)
        sizes = np.bincount(codes)
        return SimpleNamespace(
            named=keys_and_labels,
            clusters=labels.dictionary,
            sizes=sizes,
            pieces=chunks,
        )

    def compute_distances(
        a: SimpleNamespace, b: SimpleNamespace, buffer: np.ndarray
    ) -> np.ndarray:
        sq_distances, diffs = buffer[:, : len(a.left), : len(b.left)]
        np.matmul(a.left, b.right, out=sq_distances)
        threshold = _CLOSE_THRESHOLD * min(a.farthest, b.farthest)
        lower_bound = max(a.nearest - b.farthest, b.nearest - a.farthest)
        # Dot products lose precision for close points, so subtract the coordinates directly.
        if not (lower_bound >= threshold or sq_distances.min() >= threshold**2):
            sq_distances.fill(0)
            for a_coords, b_coords in zip(a.x, b.x, strict=True):
                sq_distances += np.square(
                    np.subtract.outer(a_coords, b_coords, out=diffs), out=diffs
                )
        return np.sqrt(sq_distances, out=sq_distances)

    def to_table(
        source: SimpleNamespace, target: SimpleNamespace, sums: np.ndarray
    ) -> pa.Table:
        row_idx, cluster_idx = np.indices(sums.shape).reshape(2, -1)
        cluster_cols = [
            target.clusters.take(cluster_idx),
            sums.ravel(),
            target.sizes[cluster_idx],
        ]
        return pa.table(source.named.take(row_idx).columns + cluster_cols, output_cols)

    def sum_tile_distances(tile: pa.Table) -> pa.Table:
        sides = [tile.filter(tile[flag_col]) for flag_col in ("is_anchor", "is_member")]
        if not all(map(len, sides)):
            return pa.table({})
        centre = np.median(get_coordinates(tile), axis=0)
        anchors, members = (build_block(table, centre) for table in sides)
        include_reverse = mutual and len(anchors.named) < len(tile)
        forward_sums = np.zeros((len(anchors.named), len(members.sizes)))
        reverse_sums = np.zeros(
            (len(members.named), len(anchors.sizes) if include_reverse else 0)
        )
        # Allocate with Arrow, which unlike NumPy aligns memory for the widest SIMD instructions.
        shape = (2, _CHUNK_ROWS, _CHUNK_ROWS)
        buffer = np.ndarray(shape, np.float64, pa.allocate_buffer(8 * math.prod(shape)))
        for a, b in product(anchors.pieces, members.pieces):
            distances = compute_distances(a, b, buffer)
            forward_sums[a.rows, b.clusters] += distances @ b.membership
            if include_reverse:
                reverse_sums[b.rows, a.clusters] += distances.T @ a.membership
        return pa.concat_tables(
            [
                to_table(anchors, members, forward_sums),
                to_table(members, anchors, reverse_sums),
            ]
        )

    output_cols = ["key", "label", "cluster", "distance", "members"]
    dtypes = dict(tiles.dtypes)
    schema = (
        "key {key}, label {label}, cluster {label}, distance double, members bigint"
    )
    return tiles.groupBy("tile").applyInArrow(
        sum_tile_distances, schema.format(**dtypes)
    )
