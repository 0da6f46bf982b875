"""Tests for random forest training on tables too large for a dense row-by-category bin matrix."""

from statistics import mean
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from tallyhouse.curate.jobs import gold_candidate_features
from tallyhouse.model import features, forest, jobs, store, training, trees
from tallyhouse.operators import ranking
from tallyhouse.schemas import GOLD_CANDIDATES
from tallyhouse.warehouse import Warehouse
from tests.support import to_records, get_sample_folder, to_sorted_tuples
from tests.test_model import area_under_roc, make_synthetic_gold


@pytest.fixture(scope="module", autouse=True)
def too_wide_for_dense_bins():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(forest, "MAX_DENSE_SLOTS", 0)
        patch.setattr(
            RandomForestClassifier,
            "fit",
            Mock(side_effect=AssertionError("Every slot got a bin")),
        )
        yield


@pytest.fixture(scope="module")
def trained(spark, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("wide"))
    for job in (gold_candidate_features, jobs.train_win_model):
        job(spark, get_sample_folder("sf0.01"), warehouse.root)
    return warehouse


def test_wide_forest_ranks_holdout_winners_above_losers(spark, data_dir, trained):
    depths = [tree.depth for tree in store.load_model(trained).stages[-1].trees]
    assert (len(depths), max(depths)) == (forest.TREES, forest.MAX_DEPTH)
    assert area_under_roc(to_records(trained.read(training.HOLDOUT_SCORES))) >= 0.85
    assert (
        dict(
            to_sorted_tuples(
                jobs.model_evaluation_report(spark, data_dir, trained.root),
                "label",
                "recall",
            )
        )["macro"]
        >= 0.6
    )


def test_wide_forest_uses_rare_categories_and_is_independent_of_partitioning(
    spark, monkeypatch
):
    is_rare = F.col("id") < 4
    gold_df = make_synthetic_gold(
        spark,
        6000,
        party=F.when(is_rare, "Rare").otherwise("X"),
        won=is_rare.cast("int"),
    )
    models = [forest.fit_forest(gold_df)]
    monkeypatch.setattr(trees, "ROWS_PER_TASK", 550)
    models.append(forest.fit_forest(gold_df.repartition(3)))
    baseline_scores, repartitioned_scores = (
        to_sorted_tuples(
            forest.with_win_probability(m, gold_df), "result_id", "win_probability"
        )
        for m in models
    )
    assert baseline_scores == repartitioned_scores
    assert [
        result_id for result_id, probability in baseline_scores if probability > 0.5
    ] == [0, 1, 2, 3]
    assert (
        models[0].stages[-1].numFeatures == 5
        and forest.get_feature_importances(models[0])["party_Rare"] > 0
    )


def test_wide_forest_scores_every_valid_profile(spark, data_dir, trained):
    scores_df = jobs.score_candidate_profiles(spark, data_dir, trained.root)
    valid_df = jobs.validate_candidate_profiles(spark, data_dir).filter("valid")
    assert to_sorted_tuples(scores_df, "profile_id") == to_sorted_tuples(
        valid_df, "profile_id"
    )
    party_scores = to_sorted_tuples(scores_df, "party", "win_probability")
    major_party_mean, independent_mean = (
        mean(score for party, score in party_scores if party == name)
        for name in ("PVJM", "IND")
    )
    assert 0 < independent_mean < major_party_mean < 100


def test_wide_forest_reports_feature_importances(spark, data_dir, trained):
    importances = forest.get_feature_importances(store.load_model(trained))
    assert (
        sum(importances.values()) == pytest.approx(1) and min(importances.values()) >= 0
    )
    assert ("total_assets",) in to_sorted_tuples(
        jobs.model_feature_importance(spark, data_dir, trained.root), "feature"
    )


def test_wide_forest_win_rate_increases_with_calibration_band(spark, data_dir, trained):
    calibration_df = jobs.model_calibration(spark, data_dir, trained.root, bands=2)
    (_, lower_count, lower_win_rate), (_, upper_count, upper_win_rate) = (
        to_sorted_tuples(calibration_df, "band", "candidates", "share_that_won")
    )
    assert (
        lower_count + upper_count == trained.read(training.HOLDOUT_SCORES).count()
        and lower_win_rate < upper_win_rate
    )


def compute_task_counts(
    tree: list[trees.Node], parties: int, **columns: np.ndarray
) -> dict[tuple, tuple]:
    """Return one task's label counts, sampling each row once. Features are a numeric value, party and binary education."""
    batch = pa.record_batch({"lot": np.full(len(columns["won"]), -(2**63)), **columns})
    count_batches = trees._count_split_labels(
        [tree], np.array([1]), np.array([0, *[1] * parties, 2, 2]), 4, iter([batch])
    )
    rows = [row for count_batch in count_batches for row in count_batch.to_pylist()]
    return {
        (row["node"], row["slot"], row["bin"]): (row["lost"], row["won"])
        for row in rows
    }


def test_evaluating_party_split_processes_only_matching_rows(monkeypatch):
    row_ids = np.arange(60_000)
    bincount_spy = Mock(wraps=np.bincount)
    monkeypatch.setattr(np, "bincount", bincount_spy)
    tree = [
        trees.Node(slot=9, left=1),
        trees.Node(candidates=np.array([7, 9, 20_000])),
        trees.Node(),
    ]
    columns = {
        "number": row_ids % 4,
        "party": 1 + row_ids // 3,
        "education": 20_001 + row_ids % 2,
    }
    counts = compute_task_counts(tree, 20_000, won=row_ids % 3 // 2, **columns)
    assert counts == {
        (1, -1, 0): (39_998, 19_999),
        (1, 7, 0): (2, 1),
        (1, 20_000, 0): (2, 1),
    }
    assert (
        sum(
            len(bin_indices) + num_bins
            for (bin_indices, _, num_bins), _ in bincount_spy.call_args_list
        )
        < 100
    )


def test_label_counts_match_brute_force_for_all_split_types():
    rng = np.random.default_rng(0)
    won, numeric_bin, party, education = (
        rng.integers(*bounds, 500) for bounds in [(0, 2), (0, 4), (1, 5), (6, 8)]
    )
    tree = [
        trees.Node(slot=0, bin=1, left=1),
        trees.Node(slot=3, left=3),
        trees.Node(slot=5, left=5),
    ]
    tree += [trees.Node(candidates=rng.permutation(8)) for _ in range(6)]
    tree[4] = trees.Node(slot=7, left=7)
    node_masks = {3: (numeric_bin <= 1) & (party != 3), 5: numeric_bin > 1}
    node_masks |= {
        node_id: (numeric_bin <= 1) & (party == 3) & (education == node_id - 1)
        for node_id in (7, 8)
    }
    right_masks = {
        (-1, 0): True,
        **{(0, threshold): numeric_bin > threshold for threshold in range(4)},
    }
    right_masks |= {
        (slot, 0): (party == slot) | (education == slot) for slot in range(1, 8)
    }
    right_labels = {
        (node_id, *split): won[node_masks[node_id] & right_masks[split]]
        for node_id in node_masks
        for split in right_masks
    }
    expected = {
        key: (len(labels) - labels.sum(), labels.sum())
        for key, labels in right_labels.items()
        if len(labels)
    }
    assert (
        compute_task_counts(
            tree, 5, won=won, number=numeric_bin, party=party, education=education
        )
        == expected
    )


def test_cached_training_blocks_contain_each_row_once(spark, monkeypatch):
    cache_spy = Mock(wraps=trees.cached)
    monkeypatch.setattr(trees, "cached", cache_spy)
    forest.fit_forest(make_synthetic_gold(spark, 6000))
    blocks = cache_spy.call_args.args[0].toArrow()
    assert len(blocks) <= spark.sparkContext.defaultParallelism
    sampling_keys = trees._apply_to_deserialized(
        pa.Table.from_batches, blocks.to_batches()
    )["lot"]
    assert len(sampling_keys) == len(sampling_keys.unique()) == 6000


def test_training_sorts_numeric_features_once_without_materializing_gold(
    spark, warehouse, monkeypatch
):
    sort_spy = Mock(wraps=ranking._sorted_slices)
    materialize_spy = Mock(wraps=training.materialize)
    monkeypatch.setattr(ranking, "_sorted_slices", sort_spy)
    monkeypatch.setattr(training, "materialize", materialize_spy)
    warehouse.table(GOLD_CANDIDATES).replace(make_synthetic_gold(spark, 700))
    assert training.train_and_save(warehouse).count() == 140
    assert sort_spy.call_count == 1
    assert [call.args[0].columns for call in materialize_spy.call_args_list] == [
        list(training.HOLDOUT_SCORES.columns)
    ]


@pytest.mark.parametrize("size", [9, 1000])
def test_thresholds_are_exact_quantiles_of_scaled_features(spark, size):
    row_id = F.col("id")
    columns = {
        "total_liabilities": F.when(row_id % 3 > 0, row_id * row_id),
        "total_population": F.when(row_id % 100 < 2, row_id),
        "criminal_cases": (row_id == 3).cast("int"),
        "literacy_rate": F.when(row_id % 5 > 0, F.sin(row_id)).otherwise(float("nan")),
        "sex_ratio": F.when(row_id > 0, row_id).otherwise(1e20),
    }
    gold_df = make_synthetic_gold(spark, size, **columns)
    scales, classes = features.fit_numeric_scales(gold_df, steps=31)
    scaled_matrix = features.build_scaled_matrix(gold_df, scales, classes).toArrow()
    assert {scale.column for scale in scales} == {*columns, "total_assets", "electors"}
    for scale in scales:
        values, counts = np.unique(scaled_matrix[scale.column], return_counts=True)
        _, first_indices = np.unique(
            counts.cumsum()[:-1] * 31 // size, return_index=True
        )
        assert scale.thresholds() == (
            values[first_indices].tolist() or [0.0]
        ), scale.column
