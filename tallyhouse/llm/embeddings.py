"""Vector deduplication with a pivot-permutation index (Amato and Savino, Infoscale 2008; Tellez et al., SISAP 2011).

Each vector is represented by its nearest pivots in order, and indexed in the inverted lists of the first few. Vectors
in the same list are candidates if they share enough pivots, and their cosine similarity is then computed exactly, so
there are no false positives. Recall is about 99% for pairs right at a threshold of 0.98, and higher for closer pairs.

Vectors within half the threshold angle of the same pivot all match each other, by the triangle inequality. They form
a clique (the ``clan`` column), whose edges are counted without pairwise comparison.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.tiles import TILE_KEY, assign_tiles, merge_components
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.groups import with_group_totals
from tallyhouse.operators.joins import join_skewed
from tallyhouse.session import materialize

_SCORES_PER_BATCH = 2**22
_ROUNDING_MARGIN = 1e-12


@dataclass(frozen=True)
class IndexSettings:
    """Settings for an index of about sqrt(distinct vectors) pivots, chosen from at most ``max_pivots`` samples.

    Each vector is represented by its ``described_by`` nearest pivots and indexed under the first ``listed_under``.
    A candidate pair shares at least ``min_shared`` pivots. Inverted lists with more than ``block_rows`` vectors are
    split across tasks.
    """

    max_pivots: int = 16_384
    described_by: int = 10
    listed_under: int = 3
    min_shared: int = 4
    block_rows: int = 1024


def _l2_normalise(vectors: pa.ListArray) -> np.ndarray:
    """Scale vectors of the same dimension to unit length, avoiding overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def choose_pivots(
    distinct_df: DataFrame, min_cosine: float, settings: IndexSettings
) -> np.ndarray:
    """Choose pivots of the most common dimension, separated by at least three times the threshold angle.

    Multiple pivots within one near-duplicate cluster would be ranked differently by each member, so such a cluster
    gets a single pivot at the centroid of its sampled members.
    """
    modal_dim = (
        distinct_df.groupBy("width").count().orderBy(F.desc("count"), "width").first()
    )
    if modal_dim is None:
        return np.ones((1, 1))
    n_samples = min(
        settings.max_pivots, math.isqrt(modal_dim["count"]) + 4 * settings.described_by
    )
    sample_df = (
        distinct_df.filter(F.col("width") == modal_dim["width"])
        .orderBy(F.xxhash64("id"), "id")
        .limit(n_samples)
    )
    sample = _l2_normalise(
        sample_df.select("vector").toArrow()["vector"].combine_chunks()
    )
    max_pivot_cosine = math.cos(min(3 * math.acos(min_cosine), math.pi / 3))
    sums, n_pivots = sample.copy(), 1
    for candidate in sample[1:]:
        cosines = sample[:n_pivots] @ candidate
        if cosines.max() >= min_cosine:
            sums[cosines.argmax()] += candidate
        elif cosines.max() < max_pivot_cosine:
            sample[n_pivots] = sums[n_pivots] = candidate
            n_pivots += 1
    return sums[:n_pivots] / np.linalg.norm(sums[:n_pivots], axis=1, keepdims=True)


def find_nearest_pivots(vector: Column | str, pivots: np.ndarray, k: int) -> Column:
    """Return the ``order`` of the ``k`` nearest pivots and the ``cosine`` similarity to the nearest.

    Vectors whose dimension differs from the pivots' get an arbitrary order and a cosine of 0.
    """

    @F.arrow_udf("struct<order: array<int>, cosine: double>")
    def rank_pivots(vectors: pa.Array) -> pa.Array:
        rankings = np.tile(np.arange(k, dtype=np.int32), (len(vectors), 1))
        cosines = np.zeros(len(vectors))
        valid_rows = np.flatnonzero(
            pc.list_value_length(vectors).to_numpy() == pivots.shape[1]
        )
        batch_size = max(_SCORES_PER_BATCH // len(pivots), 1)
        for start in range(0, len(valid_rows), batch_size):
            rows = valid_rows[start : start + batch_size]
            distances = -_l2_normalise(vectors.take(rows)) @ pivots.T
            nearest = np.argpartition(distances, k - 1)[:, :k]
            rankings[rows] = np.take_along_axis(
                nearest, np.take_along_axis(distances, nearest, 1).argsort(), 1
            )
            cosines[rows] = -distances.min(axis=1)
        pivot_lists = pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1, dtype=np.int32) * k, rankings.ravel()
        )
        return pa.StructArray.from_arrays([pivot_lists, cosines], ["order", "cosine"])

    return rank_pivots(vector)


def _count_shared_pivots(
    left: np.ndarray, right: np.ndarray, below: float = math.inf
) -> np.ndarray:
    """Count the shared pivots with an index less than ``below`` for each pair of ``left`` and ``right`` rows."""
    pivots, inverse = np.unique(np.vstack([left, right]), return_inverse=True)
    membership = np.zeros((len(pivots), len(right)), np.uint8)
    membership[inverse[len(left) :], np.arange(len(right))[:, None]] = 1
    membership[pivots >= below] = 0
    return sum(membership[column] for column in inverse[: len(left)].T)


def _compare_tile(
    tile: pa.Table, min_cosine: float, settings: IndexSettings
) -> pa.Table:
    """Return the id, neighbour count and union-find root of each matched vector within a tile."""
    ids, copies, in_high_block = (
        tile[name].to_numpy() for name in ("id", "copies", "in_high_block")
    )
    rankings = tile["order"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    is_cross_block = tile["low_block"][0] != tile["high_block"][0]
    left = np.flatnonzero(~in_high_block)
    right = np.flatnonzero(in_high_block if is_cross_block else ~in_high_block)

    candidates = _count_shared_pivots(rankings[left], rankings[right]) >= min(
        settings.min_shared, rankings.shape[1]
    )
    # A pair can appear in several inverted lists; count it only under the lowest pivot index.
    index_keys = rankings[:, : settings.listed_under]
    candidates &= (
        _count_shared_pivots(
            index_keys[left], index_keys[right], below=tile["pivot"][0].as_py()
        )
        == 0
    )
    clique_ids = tile["clan"].fill_null(-1).to_numpy()
    candidates &= (clique_ids[left, None] != clique_ids[right]) | (
        clique_ids[right] < 0
    )
    if not is_cross_block:
        candidates = np.triu(candidates, 1)

    unit_vectors = _l2_normalise(tile["vector"].combine_chunks())
    active = candidates.any(axis=1)
    rows, columns = np.nonzero(
        candidates[active]
        & (unit_vectors[left[active]] @ unit_vectors[right].T >= min_cosine)
    )
    src, dst = left[active][rows], right[columns]
    degrees = (
        np.bincount(src, copies[dst], len(ids))
        + np.bincount(dst, copies[src], len(ids))
    ).astype(np.int64)
    roots = np.arange(len(ids))
    merge_components(roots, src, dst)
    return pa.table({"id": ids, "links": degrees, "root": ids[roots]}).filter(
        degrees > 0
    )


def _compute_partial_links(
    distinct_df: DataFrame, min_cosine: float, settings: IndexSettings
) -> DataFrame:
    """Return partial (id, links, root) rows from the tiles and cliques, which together count each edge once."""

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, min_cosine, settings)

    pivots = choose_pivots(distinct_df, min_cosine, settings)
    nearest = find_nearest_pivots(
        "vector", pivots, min(settings.described_by, len(pivots))
    )
    in_clique = F.col("cosine") > math.sqrt((1 + min_cosine) / 2) + _ROUNDING_MARGIN
    ranked = distinct_df.select("*", F.inline(F.array(nearest))).withColumn(
        "clan", F.when(in_clique, F.col("order")[0])
    )
    ranked = materialize(ranked.drop("cosine"))
    aggregates = {"members": F.sum("copies"), "root": F.min("id")}
    cliques = with_group_totals(
        ranked.filter("clan IS NOT NULL"),
        ["label", "clan"],
        aggregates,
        spread_by=["id"],
    )
    postings = ranked.withColumn(
        "pivot", F.explode(F.slice("order", 1, settings.listed_under))
    )
    index_cols = ["label", "width", "pivot"]
    tiles = assign_tiles(postings, index_cols, settings.block_rows).groupBy(
        *index_cols, *TILE_KEY
    )
    tile_links = tiles.applyInArrow(compare, "id bigint, links bigint, root bigint")
    return materialize(
        tile_links.union(cliques.selectExpr("id", "members - copies", "root"))
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Link (vec_id, embedding, label) rows with equal labels and a cosine similarity of at least ``min_cosine``.

    Each row gets ``n_links`` (its number of direct neighbours), ``component_id`` (the minimum id in its connected
    component) and ``kept`` (whether that id is its own).

    Rows never match if the id or label is null, or if the vector is null, empty, zero or contains a null or non-finite
    value. Vectors of different dimensions never match. Each id must identify one vector; duplicate rows count once
    but are all returned. Other columns are ignored, and empty input produces empty output.
    """
    if not 0 < min_cosine < 1:
        raise ValueError(f"min_cosine must lie between 0 and 1, not {min_cosine}")
    finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    valid = (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & finite
        & F.exists("embedding", lambda x: x != 0)
    )
    df = embeddings.select(
        "vec_id", "label", F.when(valid, F.col("embedding")).alias("vector")
    )
    keys = ["label", "vector"]
    deduped = (
        df.dropna()
        .groupBy(keys)
        .agg(F.min("vec_id").alias("id"), F.count_distinct("vec_id").alias("copies"))
    )
    distinct_df = materialize(
        deduped.withColumns(
            {"id": F.col("id").cast("bigint"), "width": F.size("vector")}
        )
    )

    partial_links = _compute_partial_links(distinct_df, min_cosine, settings)
    roots = connected_components(partial_links.select("id", "root")).toDF("id", "root")
    exact_duplicates = distinct_df.filter("copies > 1")
    links = partial_links.select("id", "links").union(
        exact_duplicates.selectExpr("id", "copies - 1")
    )
    link_counts = (
        links.groupBy("id").agg(F.sum("links").alias("links")).join(roots, "id", "left")
    )

    members = join_skewed(df, exact_duplicates.select(*keys, "id"), keys, ["vec_id"])
    members = join_skewed(
        members.selectExpr("vec_id", "coalesce(id, vec_id) AS id"),
        link_counts,
        ["id"],
        ["vec_id"],
    )
    result = members.selectExpr(
        "vec_id", "coalesce(links, 0) AS n_links", "coalesce(root, id) AS component_id"
    )
    return result.withColumn("kept", F.equal_null("vec_id", "component_id"))
