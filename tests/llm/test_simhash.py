"""Tests for SimHash clustering against a brute-force pairwise comparison."""

import math
import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tallyhouse.llm import golay, jobs, simhash
from tallyhouse.llm.tiles import TILE_KEY, assign_tiles
from tallyhouse.operators import joins
from tests.llm.support import (
    make_documents_df,
    find_connected_components,
    generate_text,
    with_clashing_columns,
    write_corpus,
)
from tests.support import make_df, to_records, to_sorted_tuples


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    bits = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits)),
        2,
    )


def reference_clusters(
    fingerprints: list[int], max_distance: int = 4
) -> dict[int, int]:
    pairs = combinations(enumerate(fingerprints), 2)
    edges = [
        (i, j)
        for (i, left), (j, right) in pairs
        if (left ^ right).bit_count() <= max_distance
    ]
    return find_connected_components(range(len(fingerprints)), edges)


def flip_random_bits(fingerprint: int, num_bits: int, rng: random.Random) -> int:
    return fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))


def to_signed_int64(fingerprints: list[int]) -> np.ndarray:
    return np.array(fingerprints, np.uint64).astype(np.int64)


def test_fingerprints_within_hamming_distance_four_share_a_key():
    masks = to_signed_int64(
        [
            sum(1 << bit for bit in bits)
            for distance in range(5)
            for bits in combinations(range(64), distance)
        ]
    )
    originals = np.random.default_rng(1).integers(-(2**63), 2**63, len(masks))
    keys_and_counts = [
        golay.compute_fuzzy_keys(fingerprints)
        for fingerprints in (originals, originals ^ masks)
    ]
    packed_keys = np.sort(
        np.concatenate(
            [
                np.repeat(np.arange(len(masks)), counts) << 32 | keys
                for keys, counts in keys_and_counts
            ]
        )
    )
    assert np.bincount(
        packed_keys[1:][packed_keys[1:] == packed_keys[:-1]] >> 32, minlength=len(masks)
    ).all()


def test_random_fingerprints_have_low_key_collision_rate():
    keys, counts = golay.compute_fuzzy_keys(
        np.random.default_rng(2).integers(-(2**63), 2**63, 20_000)
    )
    buckets = defaultdict(list)
    for key, doc_id in zip(
        keys.tolist(), np.repeat(np.arange(20_000), counts).tolist()
    ):
        buckets[key].append(doc_id)
    candidate_pairs = {
        pair for doc_ids in buckets.values() for pair in combinations(doc_ids, 2)
    }
    assert counts.max() <= 33
    assert len(candidate_pairs) / math.comb(20_000, 2) < 1e-4


def test_simhash_groups_matches_brute_force(spark, tmp_path, odd_texts):
    texts = odd_texts + [
        f"{generate_text(seed, 400)} {generate_text(suffix_length, suffix_length)}"
        for seed in (20, 21)
        for suffix_length in range(0, 40, 4)
    ]
    fingerprints = [*map(plain_fingerprint, texts)]
    clusters = reference_clusters(fingerprints)
    assert any(
        fingerprints[doc_id] != fingerprints[component_id]
        for doc_id, component_id in clusters.items()
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in clusters.items()
    ]
    assert (
        to_sorted_tuples(jobs.simhash_groups(spark, write_corpus(tmp_path, texts)))
        == expected
    )


@pytest.mark.parametrize(("max_distance", "block_rows"), [(4, 1024), (4, 6), (2, 6)])
def test_groups_chains_and_dense_clusters_into_connected_components(
    spark, max_distance, block_rows
):
    rng = random.Random(4)
    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for _ in range(60):
        chain.append(flip_random_bits(chain[-1], rng.choice([2, 4, 4, 4, 5]), rng))
    fingerprints = (
        chain
        + [centre] * 100
        + [flip_random_bits(centre, rng.randint(1, 7), rng) for _ in range(300)]
    )
    rng.shuffle(fingerprints)
    df = make_df(
        spark,
        enumerate(to_signed_int64(fingerprints).tolist()),
        doc_id="bigint",
        fingerprint="bigint",
    )
    components_df = simhash.group_fingerprints(df, max_distance, block_rows)
    assert dict(
        to_sorted_tuples(components_df, "doc_id", "component_id")
    ) == reference_clusters(fingerprints, max_distance)


def test_skewed_bucket_is_split_into_small_tiles(spark):
    df = spark.range(900).selectExpr(
        "id", "if(id < 600, -1, id) AS key", "int(NULL) AS clan"
    )
    tile_sizes = [
        row["count"]
        for row in to_records(
            assign_tiles(df, ["key"], 50).groupBy("key", *TILE_KEY).count()
        )
    ]
    assert len(tile_sizes) == 300 + 12 * 13 // 2
    assert max(tile_sizes) < 150


def test_tiles_pair_cluster_members_only_with_rows_outside_the_cluster(spark):
    df = spark.range(3000).selectExpr(
        "id", "id % 2 AS key", "if(id < 40 AND id % 2 = 0, NULL, 7) AS clan"
    )
    tiles_per_row = dict(
        to_sorted_tuples(assign_tiles(df, ["key"], 50).groupBy("id").count())
    )
    assert tiles_per_row == {
        row_id: 31 if row_id < 40 else 1 for row_id in range(0, 3000, 2)
    }


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, -1])
def test_drop_near_duplicates_keeps_one_row_per_cluster_and_preserves_columns(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(joins, "ROWS_PER_LANE", 1)
    text = generate_text(5)
    documents = [
        (7, text),
        (3, text),
        (3, text),
        (None, text),
        (4, None),
        (5, ""),
        (6, generate_text(6)),
    ]
    df = with_clashing_columns(make_documents_df(spark, documents))
    deduplicated_df = simhash.drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert to_sorted_tuples(deduplicated_df, "doc_id", "lowest") == [
        (doc_id, "clash") for doc_id in (None, 3, 4, 6)
    ]


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="from 0 to 4"):
        simhash.near_duplicate_groups(make_documents_df(spark, []), max_distance=5)
