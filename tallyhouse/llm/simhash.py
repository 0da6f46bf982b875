"""Near-duplicate detection with SimHash (Charikar, STOC 2002), using Golay-code join keys.

Fingerprints are deduplicated and then bucketed by their fuzzy keys. Candidate pairs in each bucket are verified by
Hamming distance, and the connected components of the resulting edges form the groups. No matching pair is missed,
and only ids and fingerprints are shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import map_texts
from tallyhouse.llm.golay import MAX_DISTANCE, compute_fuzzy_keys
from tallyhouse.llm.shingles import shingle_hashes
from tallyhouse.llm.tiles import TILE_KEY, assign_tiles, merge_components
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.groups import with_group_totals
from tallyhouse.operators.joins import broadcast_if_small, join_skewed, total_bytes
from tallyhouse.session import materialize

BITS = 64
BLOCK_ROWS = 1024


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    hashes = shingle_hashes(text, shingle_words)
    bit_counts = (
        np.unpackbits(hashes.astype(">u8").view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), signed=True
    )


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of the full text as a bitwise majority of its shingle hashes. Ties give a 0 bit.

    Null, empty and blank texts have fingerprint 0.
    """

    def fingerprint_batch(texts: list[bytes]) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text, shingle_words) for text in texts], pa.int64()
        )

    return map_texts(text, fingerprint_batch, "bigint")


def _build_bucket_keys(fingerprints: pa.Array) -> pa.Array:
    keys, counts = compute_fuzzy_keys(fingerprints.to_numpy())
    return pa.ListArray.from_arrays(np.append(0, counts).cumsum(dtype=np.int32), keys)


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch rows sorted by tile into column arrays, so that no tile is split across batches."""
    pending = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
        complete, pending = np.hsplit(rows, np.searchsorted(rows[0], rows[0, -1:]))
        yield complete
    yield pending


def _compute_spanning_edges(
    tile: np.ndarray, ids: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Compute spanning forest edges by comparing rows at increasing offsets, vectorized across all tiles."""
    bits = fingerprints.astype(np.uint64)
    roots = np.arange(len(ids))
    rows = np.arange(len(ids))
    tile_ends = np.searchsorted(tile, tile, side="right")
    offset = 1
    while len(rows := rows[rows + offset < tile_ends[rows]]):
        matched_rows = rows[
            np.bitwise_count(bits[rows] ^ bits[rows + offset]) <= max_distance
        ]
        merge_components(roots, matched_rows, matched_rows + offset)
        offset += 1
    is_non_root = ids != ids[roots]
    return pa.record_batch({"one": ids[is_non_root], "other": ids[roots][is_non_root]})


def _find_edges_within_tiles(
    df: DataFrame, tile: Column, max_distance: int
) -> DataFrame:
    """Return a spanning forest of the near-duplicates in each tile. Tiles with colliding ids are safely merged."""

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _compute_spanning_edges(*columns, max_distance)
            for columns in _rebatch_by_tile(batches)
        )

    tiles = (
        df.select(tile.alias("tile"), "id", "fingerprint")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return tiles.mapInArrow(verify_candidates, "one bigint, other bigint")


def _find_cross_block_edges(
    oversized_buckets: DataFrame, max_distance: int, block_rows: int
) -> DataFrame:
    """Find edges between different preliminary components (``clan``) in oversized buckets.

    Candidates are first pruned by applying the pigeonhole principle again: near-duplicate fingerprints must match in
    at least one of ``max_distance + 1`` interleaved bit bands. This separates unrelated fingerprints, whose number
    grows with the corpus.
    """
    num_bands = max_distance + 1
    masks = [
        np.uint64(sum(1 << bit for bit in range(band, BITS, num_bands))).astype(
            np.int64
        )
        for band in range(num_bands)
    ]
    band_keys = [
        F.xxhash64("key", mask, F.col("fingerprint").bitwiseAND(mask))
        for mask in map(F.lit, masks)
    ]
    banded = oversized_buckets.select(
        F.explode(F.array(band_keys)).alias("part"), "id", "fingerprint", "clan"
    )
    tiles = assign_tiles(banded, ["part"], block_rows).withColumn(
        "id", F.coalesce("clan", "id")
    )
    return _find_edges_within_tiles(tiles, F.xxhash64("part", *TILE_KEY), max_distance)


def _find_component_roots(
    unique_fingerprints: DataFrame, max_distance: int, block_rows: int
) -> DataFrame:
    """Return (id, root) for each distinct fingerprint that is connected to one with a lower id.

    Oversized buckets are first searched block by block. This already connects most members of a large near-duplicate
    group, so they don't need to be compared across blocks.
    """
    keyed = unique_fingerprints.select(
        F.explode("keys").alias("key"), "id", "fingerprint"
    )
    bucket_size = F.col("group_size")
    buckets = with_group_totals(
        keyed, ["key"], {}, spread_by=["id"], having=bucket_size > block_rows
    )
    block = F.zeroifnull(
        F.pmod(F.xxhash64("id", "key"), F.ceil(bucket_size / block_rows))
    )
    roots = connected_components(
        _find_edges_within_tiles(
            buckets, F.shiftleft(block, 32) + F.col("key"), max_distance
        )
    )
    oversized_buckets = buckets.filter(bucket_size.isNotNull())
    if not oversized_buckets.isEmpty():
        with_components = materialize(
            oversized_buckets.join(roots.toDF("id", "clan"), "id", "left")
        )
        roots = connected_components(
            roots.union(
                _find_cross_block_edges(with_components, max_distance, block_rows)
            )
        )
    return roots.toDF("id", "root")


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = 4, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Add ``component_id``, the lowest id in the connected component, to each (doc_id, fingerprint) row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Ids must be integers. A row with
    a null id or fingerprint matches nothing and uses its own id as the component id.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"The keys cover distances from 0 to {MAX_DISTANCE}, not {max_distance}"
        )
    doc_fingerprints = materialize(fingerprints.select("doc_id", "fingerprint"))
    min_id = F.min("doc_id").cast("bigint")
    unique_fingerprints = (
        doc_fingerprints.dropna()
        .groupBy("fingerprint")
        .agg(min_id.alias("id"), F.count("*").alias("n"))
    )
    unique_fingerprints = materialize(
        unique_fingerprints.withColumn(
            "keys", F.arrow_udf(_build_bucket_keys, "array<int>")("fingerprint")
        )
    )
    roots = _find_component_roots(unique_fingerprints, max_distance, block_rows)
    fingerprint_roots = unique_fingerprints.join(roots, "id", "left").filter(
        "n > 1 OR root IS NOT NULL"
    )
    fingerprint_roots = fingerprint_roots.selectExpr(
        "fingerprint", "coalesce(root, id) AS root"
    )
    joined = join_skewed(
        doc_fingerprints, fingerprint_roots, ["fingerprint"], spread_by=["doc_id"]
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id"))
    return joined.select("doc_id", "fingerprint", component.alias("component_id"))


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return doc_id, fingerprint and ``component_id`` (the lowest id in the group) for each (doc_id, text) row.

    Texts with no words, including nulls, form one group. Duplicate rows are preserved, other columns are ignored,
    and empty input yields an empty result.
    """
    fingerprints = documents.select(
        "doc_id", simhash("text", shingle_words).alias("fingerprint")
    )
    return group_fingerprints(fingerprints, max_distance)


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the document with the lowest id in each group, preserving all columns and deduplicating repeated rows.

    Rows with a null id are kept. Texts are shuffled only if the set of ids to drop is too large to broadcast.
    """
    groups = near_duplicate_groups(documents, shingle_words, max_distance)
    id_stats = groups.groupBy("doc_id").agg(
        F.count("*").alias("n"), F.min("component_id").alias("lowest")
    )
    duplicates = materialize(id_stats.filter("lowest < doc_id OR n > 1"))
    size_bytes, num_repeated_roots = duplicates.agg(
        total_bytes(duplicates), F.count_if(F.col("lowest") == F.col("doc_id"))
    ).first()
    duplicates = broadcast_if_small(duplicates, size_bytes)
    unique_docs = documents.join(
        duplicates, documents["doc_id"] == duplicates["doc_id"], "left_anti"
    )
    if not num_repeated_roots:
        return unique_docs
    repeated_root_docs = documents.join(
        duplicates.filter("lowest = doc_id"), "doc_id", "left_semi"
    )
    return unique_docs.unionByName(
        repeated_root_docs.dropDuplicates(["doc_id", "text"])
    )
