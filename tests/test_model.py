"""Tests for the win model: train/test split, holdout performance, reproducibility and scoring with the saved model."""

from collections import Counter, defaultdict
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.crosscheck import build_duckdb_sql
from tallyhouse.curate.jobs import gold_candidate_features
from tallyhouse.errors import ModelMissingError
from tallyhouse.model import forest, jobs, split, store, training, trials
from tallyhouse.model.features import NUMERIC_INPUTS
from tallyhouse.model.requests import REJECTED_REQUESTS
from tallyhouse.operators.frames import conform_to_schema
from tallyhouse.schemas import GOLD_CANDIDATES, GOLD_IDS
from tallyhouse.streaming.jobs import stream_score_profiles
from tallyhouse.warehouse import Warehouse
from tests.support import (
    add_input,
    make_df,
    read_input,
    to_records,
    run_duckdb,
    get_sample_folder,
    to_sorted_tuples,
    write_inputs,
)


def area_under_roc(scores: list[dict]) -> float:
    loser_scores, winner_scores = (
        np.array([row["win_probability"] for row in scores if row["won"] == won])
        for won in (0, 1)
    )
    return (np.sign(winner_scores[:, None] - loser_scores).mean() + 1) / 2


def make_synthetic_gold(spark, size: int, **overrides):
    """Build a gold DataFrame where the richest candidates win, `electors` is constant and other numeric features are null."""
    row_id = F.col("id")
    defaults = {
        "affidavit_id": row_id,
        "result_id": row_id,
        "year": 2014 + row_id % 2 * 5,
        "constituency_name": (row_id % 11).cast("string"),
        "party": F.when(row_id % 3 > 0, "X"),
        "total_assets": row_id % 7 * 1000,
        "electors": F.lit(5),
        "won": (row_id % 7 == 6).cast("int"),
    }
    return conform_to_schema(
        spark.range(size).withColumns(defaults | overrides), GOLD_CANDIDATES.columns
    )


@pytest.fixture(scope="module")
def trained(spark, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("model"))
    for job in (gold_candidate_features, jobs.train_win_model):
        job(spark, get_sample_folder("sf0.01"), warehouse.root)
    return warehouse


@pytest.fixture(scope="module")
def scores(spark, data_dir, trained) -> dict[int, dict]:
    return {
        row["profile_id"]: row
        for row in to_records(
            jobs.score_candidate_profiles(spark, data_dir, trained.root)
        )
    }


def test_split_is_stratified_and_independent_of_partitioning(spark, monkeypatch):
    gold_df = make_synthetic_gold(spark, 5003)
    rows = to_sorted_tuples(
        split.with_split(gold_df), "result_id", "year", "won", "split"
    )
    sizes = Counter((won, split_name) for _, _, won, split_name in rows)
    assert all(
        abs(sizes[won, "test"] - (sizes[won, "test"] + sizes[won, "train"]) / 5) <= 0.5
        for won in (0, 1)
    )
    assert (
        0.15
        < mean(split_name == "test" for _, year, _, split_name in rows if year == 2014)
        < 0.25
    )
    monkeypatch.setattr(split, "BITS_PER_PASS", 2)
    monkeypatch.setattr(split, "FEW_DRAWS", 30)
    assert (
        to_sorted_tuples(
            split.with_split(gold_df.repartition(5)),
            "result_id",
            "year",
            "won",
            "split",
        )
        == rows
    )
    assert (
        to_sorted_tuples(split.with_split(make_synthetic_gold(spark, 2)), "split")
        == [("train",)] * 2
    )


def test_model_meets_holdout_auc_and_recall_thresholds(spark, data_dir, trained):
    holdout_df = trained.read(training.HOLDOUT_SCORES)
    test_df = jobs.stratified_split(spark, data_dir, trained.root).where(
        "split = 'test'"
    )
    assert to_sorted_tuples(holdout_df, *GOLD_IDS) == to_sorted_tuples(
        test_df, *GOLD_IDS
    )
    assert area_under_roc(to_records(holdout_df)) >= 0.85
    report = {
        row["label"]: row
        for row in to_records(
            jobs.model_evaluation_report(spark, data_dir, trained.root)
        )
    }
    assert report["macro"]["recall"] >= 0.6


def test_evaluation_report_matches_confusion_matrix(spark):
    scores_df = make_df(
        spark,
        [(0, 0)] * 6 + [(0, 1)] * 2 + [(1, 0), (1, 1)],
        won="int",
        prediction="int",
    )
    assert {
        label: metrics
        for label, *metrics in to_sorted_tuples(training.evaluation_report(scores_df))
    } == {
        "lost": pytest.approx([8, 7, 6, 6 / 7, 0.75, 0.8, 0.7]),
        "won": pytest.approx([2, 3, 1, 1 / 3, 0.5, 0.4, 0.7]),
        "macro": pytest.approx([10, 10, 7, 25 / 42, 0.625, 0.6, 0.7]),
        "weighted": pytest.approx([10, 10, 7, 79 / 105, 0.7, 0.72, 0.7]),
    }
    assert ("won", 0, 0, 0, 0, 0, 0, 1) in to_sorted_tuples(
        training.evaluation_report(scores_df.where("won + prediction = 0"))
    )


def test_calibration_assigns_each_score_to_one_bin(spark):
    scores_df = make_df(
        spark,
        [(0.0, 0), (0.2, 1), (0.75, 0), (1.0, 1), (0.95, 1)],
        win_probability="double",
        won="int",
    )
    bins = to_sorted_tuples(training.calibration(scores_df, bands=4))
    assert bins == [pytest.approx((0, 2, 0.1, 0.5)), pytest.approx((3, 3, 0.9, 2 / 3))]


def test_trial_runs_retrain_only_when_inputs_change(spark, tmp_path, monkeypatch):
    training_runs = []
    monkeypatch.setattr(
        trials,
        "train_on_gold",
        lambda lake: training_runs.append(store.publish_model(lake.warehouse, "")),
    )
    input_dir = write_inputs(tmp_path)
    for _ in range(2):
        trials.warehouse_with_model(spark, input_dir, None)
    assert len(training_runs) == 1
    add_input(tmp_path, "election_results", [{}])
    trials.warehouse_with_model(spark, input_dir, None)
    assert len(training_runs) == 2


def test_feature_importances_use_encoded_feature_names(spark, data_dir, trained):
    importances = forest.get_feature_importances(store.load_model(trained))
    assert (
        sum(importances.values()) == pytest.approx(1)
        and {*NUMERIC_INPUTS, "party_IND"} < importances.keys()
    )
    top_features = to_sorted_tuples(
        jobs.model_feature_importance(spark, data_dir, trained.root)
    )
    assert [(rank, importance) for rank, _, importance in top_features] == list(
        enumerate(sorted(importances.values())[:-11:-1], start=1)
    )
    assert "total_assets" in [name for _, name, _ in top_features]


def test_training_is_deterministic_and_ignores_all_null_columns(spark):
    gold_df = make_synthetic_gold(spark, 400)
    models = [
        forest.fit_forest(df)
        for df in (gold_df, gold_df.orderBy(F.desc("result_id")).repartition(3))
    ]
    first, second = (
        to_sorted_tuples(
            forest.with_win_probability(m, gold_df), "result_id", "win_probability"
        )
        for m in models
    )
    assert first == second
    importances = forest.get_feature_importances(models[0])
    assert list(importances) == [
        "total_assets",
        "electors",
        "party_Unknown",
        "party_X",
        "education_Unknown",
    ]
    assert (
        max(importances, key=importances.get) == "total_assets"
        and importances["electors"] == 0
    )


def test_forest_features_include_rare_categories(spark):
    is_rare = F.col("id") < 4
    gold_df = make_synthetic_gold(
        spark,
        6000,
        party=F.when(is_rare, "Rare").otherwise("X"),
        won=is_rare.cast("int"),
    )
    model = forest.fit_forest(gold_df)
    assert (
        model.stages[-1].numFeatures == len(forest.get_feature_importances(model)) == 5
    )
    assert forest.get_feature_importances(model)["party_Rare"] > 0


def test_single_class_training_data_produces_no_model(spark, data_dir, warehouse):
    losers_df = make_synthetic_gold(spark, 50, won=F.lit(0))
    warehouse.table(GOLD_CANDIDATES).replace(losers_df)
    holdout_df = training.train_and_save(warehouse)
    for df in (
        holdout_df,
        training.evaluation_report(holdout_df),
        training.backtest(losers_df),
        training.odds_ratios(losers_df),
    ):
        assert df.isEmpty()
    for report_job in (
        jobs.model_feature_importance,
        jobs.model_evaluation_report,
        jobs.model_calibration,
    ):
        assert report_job(spark, data_dir, warehouse.root).isEmpty()
    with pytest.raises(ModelMissingError, match="run train_win_model first"):
        jobs.score_candidate_profiles(spark, data_dir, warehouse.root)


def test_scores_valid_requests_and_quarantines_invalid_requests(
    data_dir, trained, scores
):
    requests = to_records(
        run_duckdb(data_dir, build_duckdb_sql("validate_candidate_profiles"))
    )
    assert scores.keys() == {row["profile_id"] for row in requests if row["valid"]}
    rejected = sorted(
        (row["profile_id"], row["errors"]) for row in requests if not row["valid"]
    )
    assert (
        to_sorted_tuples(trained.read(REJECTED_REQUESTS), "profile_id", "errors")
        == rejected
    )
    scores_by_party = defaultdict(list)
    for row in scores.values():
        assert row["win_probability"] + row["lose_probability"] == pytest.approx(100)
        assert (
            row["win_probability"] >= 50
            if row["prediction"] == "WIN"
            else 0 <= row["win_probability"] <= 50
        )
        scores_by_party[row["party"]].append(row["win_probability"])
    assert mean(scores_by_party["PVJM"]) > mean(scores_by_party["IND"])


def test_streaming_scores_each_request_once_and_matches_batch(
    spark, data_dir, tmp_path, trained, scores
):
    requests = read_input(data_dir, "candidate_profiles")
    input_dir = write_inputs(tmp_path, candidate_profiles=requests[::2])
    stream_score_profiles(spark, input_dir, trained.root)
    add_input(tmp_path, "candidate_profiles", requests)
    responses_df = stream_score_profiles(spark, input_dir, trained.root)
    expected = {row["profile_id"]: ("rejected", None, None) for row in requests}
    expected |= {
        profile_id: ("scored", row["prediction"], row["win_probability"])
        for profile_id, row in scores.items()
    }
    actual = to_sorted_tuples(
        responses_df, "profile_id", "status", "prediction", "win_probability"
    )
    assert actual == [
        (profile_id, *response) for profile_id, response in sorted(expected.items())
    ]


def test_backtest_picks_highest_probability_candidate_per_contest(
    spark, data_dir, trained
):
    rows = to_records(jobs.backtest_latest_election(spark, data_dir, trained.root))
    assert len(rows) == trained.read(GOLD_CANDIDATES).where("year = 2019").count()
    assert area_under_roc(rows) >= 0.85
    contests = defaultdict(list)
    for row in sorted(
        rows,
        key=lambda row: (
            -row["win_probability"],
            *(row[name] or 0 for name in GOLD_IDS),
        ),
    ):
        contests[row["state_name"], row["constituency_name"]].append(row["picked"])
    assert all(picked[0] and not any(picked[1:]) for picked in contests.values())


def test_backtest_does_not_leak_latest_election_labels(spark):
    gold_df = make_synthetic_gold(spark, 400)
    flipped_df = gold_df.withColumn(
        "won", F.when(F.col("year") == 2019, 1 - F.col("won")).otherwise(F.col("won"))
    )
    first, second = (
        to_sorted_tuples(training.backtest(df), "result_id", "win_probability")
        for df in (gold_df, flipped_df)
    )
    assert first == second and len(first) == 200


def test_logistic_baseline_matches_newtons_method(spark, data_dir):
    matrix = (
        run_duckdb(data_dir, build_duckdb_sql("numeric_feature_matrix"))
        .to_pandas()
        .assign(intercept=1.0)
    )
    feature_names = [*NUMERIC_INPUTS, "intercept"]
    x = matrix[feature_names].to_numpy()
    y = matrix.won.to_numpy()
    weights = matrix.class_weight.to_numpy() / len(matrix)
    l2_penalty = np.diag([0.01] * len(NUMERIC_INPUTS) + [0])
    coefficients = np.zeros(len(feature_names))
    for _ in range(30):
        probs = 1 / (1 + np.exp(-x @ coefficients))
        gradient = x.T @ (weights * (probs - y)) + l2_penalty @ coefficients
        coefficients -= np.linalg.solve(
            x.T * (weights * probs * (1 - probs)) @ x + l2_penalty, gradient
        )
    expected = dict(zip(feature_names, np.exp(coefficients), strict=True))
    assert dict(
        to_sorted_tuples(jobs.logistic_baseline(spark, data_dir))
    ) == pytest.approx(expected, rel=1e-6)
