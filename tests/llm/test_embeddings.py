"""Tests comparing pivot-index near-duplicate detection with a brute-force all-pairs search."""

import math

import numpy as np
import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.embeddings import IndexSettings, find_near_duplicate_vectors
from tests.llm.support import find_connected_components, with_clashing_columns
from tests.support import make_df, read_input, get_sample_folder, to_sorted_tuples


def make_embeddings_df(spark, rows):
    return make_df(spark, rows, vec_id="bigint", embedding="array<double>", label="int")


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_near_duplicates(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    adjacency = (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    components = find_connected_components(
        range(len(labels)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, adjacency[vec_id].sum() - 1, min_id, vec_id == min_id)
        for vec_id, min_id in components.items()
    ]


def find_near_duplicates(
    spark, vectors: np.ndarray, labels: np.ndarray, **settings
) -> list[tuple]:
    df = make_embeddings_df(
        spark, zip(range(len(labels)), vectors.tolist(), labels.tolist())
    )
    return to_sorted_tuples(
        find_near_duplicate_vectors(df, settings=IndexSettings(**settings))
    )


@pytest.mark.parametrize("block_rows", [1024, 40])
def test_large_near_duplicate_cluster_matches_brute_force(spark, block_rows):
    rng = np.random.default_rng(1)
    random_vectors = rng.normal(size=(500, 64))
    cluster = random_vectors[0] + rng.normal(size=(300, 64)) * rng.uniform(
        0.01, 0.06, (300, 1)
    )
    vectors = rng.permutation(
        np.vstack(
            [
                random_vectors,
                cluster,
                cluster[:50],
                cluster[:5],
                3 * random_vectors[:40],
            ]
        )
    )
    labels = (rng.random(len(vectors)) < 0.2).astype(int)
    assert find_near_duplicates(
        spark, vectors, labels, block_rows=block_rows
    ) == brute_force_near_duplicates(vectors, labels)


def test_high_recall_just_above_threshold_and_no_matches_just_below(spark):
    rng = np.random.default_rng(2)
    base = normalize_vectors(rng.normal(size=(2000, 64)))
    orthogonal = rng.normal(size=(2000, 64))
    orthogonal = normalize_vectors(
        orthogonal - (orthogonal * base).sum(axis=1, keepdims=True) * base
    )
    cosines = np.repeat([0.980001, 0.979999], 1000)[:, None]
    vectors = np.vstack([base, cosines * base + np.sqrt(1 - cosines**2) * orthogonal])
    link_counts = np.array(
        [
            n_links
            for _, n_links, _, _ in find_near_duplicates(
                spark, vectors, np.zeros(4000, int)
            )
        ]
    )
    assert link_counts[:1000].mean() >= 0.98
    assert not link_counts[1000:2000].any()


def test_job_matches_brute_force(spark):
    rows = sorted(
        read_input(get_sample_folder("sf0.001"), "embeddings"),
        key=lambda row: row["vec_id"],
    )
    vectors, labels = (
        np.array([row[name] for row in rows]) for name in ("embedding", "label")
    )
    assert to_sorted_tuples(
        jobs.embedding_duplicates(spark, get_sample_folder("sf0.001"))
    ) == brute_force_near_duplicates(vectors, labels)


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    unmatched_rows = [(vector, 1) for vector in invalid_vectors * 2] + [
        ([1.0, 2.0], None)
    ] * 2
    rows_2d = [(1, [1.0, 2.0], 1)] * 2 + [
        (2, [1e300, 2e300], 1),
        (3, [1e-300, 2e-300], 1),
        (None, [1.0, 2.0], 1),
    ]
    rows_3d = [(4, [1.0, 2.0, 0.0], 1), (5, [1.0, 2.0, 0.1], 1)]
    df = make_embeddings_df(
        spark,
        rows_2d
        + rows_3d
        + [(vec_id, *row) for vec_id, row in enumerate(unmatched_rows, 10)],
    )
    assert to_sorted_tuples(find_near_duplicate_vectors(with_clashing_columns(df))) == [
        (None, 0, None, True),
        *[(1, 2, 1, True)] * 2,
        (2, 2, 1, False),
        (3, 2, 1, False),
        (4, 1, 4, True),
        (5, 1, 4, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(10, 10 + len(unmatched_rows))),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        to_sorted_tuples(find_near_duplicate_vectors(make_embeddings_df(spark, [])))
        == []
    )
