"""Tiled pairwise comparison of rows within buckets that may be too large for a single task.

An oversized bucket is split into blocks, and each pair of blocks forms a tile. The skew usually comes from one group of
near-duplicates. If these are a known cluster (the ``clan`` column), their blocks are paired only with blocks of other
rows, so their cost is linear rather than quadratic. Each tile emits a spanning forest of its edges.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_skewed

TILE_KEY = ["low_block", "high_block"]


def _find_oversized_buckets(
    df: DataFrame, bucket_cols: Sequence[str], block_size: int
) -> DataFrame:
    """Return buckets over ``block_size`` rows, with their largest cluster and block counts inside and outside it."""
    cluster_counts = df.groupBy(*bucket_cols, "clan").count()
    largest = F.max(F.when(F.isnotnull("clan"), F.struct("count", "clan")))
    bucket_sizes = cluster_counts.groupBy(*bucket_cols).agg(
        F.sum("count").alias("size"), largest.alias("largest")
    )
    cluster_size = F.zeroifnull("largest.count")
    return bucket_sizes.filter(F.col("size") > block_size).select(
        *bucket_cols,
        F.col("largest.clan").alias("main_clan"),
        F.ceil(cluster_size / block_size).alias("inner_blocks"),
        F.ceil((F.col("size") - cluster_size) / block_size).alias("outer_blocks"),
    )


def assign_tiles(
    df: DataFrame, bucket_cols: Sequence[str], block_size: int
) -> DataFrame:
    """Replicate rows with an ``id`` and a nullable ``clan`` to their tiles, adding ``TILE_KEY`` and ``in_high_block``.

    Unless they share a cluster, any two rows in a bucket appear either on opposite sides of exactly one tile, or
    together in a diagonal tile (a block paired with itself).
    """
    sized = join_skewed(
        df,
        _find_oversized_buckets(df, bucket_cols, block_size),
        bucket_cols,
        spread_by=["id"],
    )
    n_inner = F.zeroifnull("inner_blocks")
    n_outer = F.coalesce("outer_blocks", F.lit(1))
    is_inner = F.col("clan") == F.col("main_clan")
    salt = F.xxhash64("id", *bucket_cols)
    own = F.when(is_inner, n_outer + F.pmod(salt, n_inner)).otherwise(
        F.pmod(salt, n_outer)
    )
    other = F.col("other_block")
    n_tiles = F.when(is_inner, n_outer).otherwise(n_outer + n_inner)
    return sized.withColumn(
        "other_block", F.explode(F.when(n_tiles > 0, F.sequence(F.lit(0), n_tiles - 1)))
    ).select(
        *df.columns,
        F.least(own, other).alias("low_block"),
        F.greatest(own, other).alias("high_block"),
        (own > other).alias("in_high_block"),
    )


def merge_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Add edges to a union-find forest in place; ``roots`` maps each index to the lowest index in its component."""
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed := roots[roots], roots):
            roots[:] = compressed
