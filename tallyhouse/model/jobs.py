"""Entry points that prepare features, train and evaluate the win model, and score requests with it."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.lakehouse import Lakehouse
from tallyhouse.model import features, forest, requests, split, store, training
from tallyhouse.model.features import NUMERIC_INPUTS
from tallyhouse.model.trials import model_lakehouse, train_on_gold, warehouse_with_model
from tallyhouse.schemas import CONTEST_KEY, GOLD_CANDIDATES, GOLD_IDS, PROFILE_FIELDS


def _select_gold_columns(lake: Lakehouse, *columns: str) -> DataFrame:
    return lake.for_reuse(GOLD_CANDIDATES, lake.features.select(*columns))


def train_win_model(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Train the random forest on the stored gold table, save it, and return its holdout scores."""
    return train_on_gold(model_lakehouse(spark, data_dir, warehouse_dir))


def model_evaluation_report(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report the saved model's holdout precision, recall and F1 per class, their averages, and accuracy."""
    warehouse = warehouse_with_model(spark, data_dir, warehouse_dir)
    return training.evaluation_report(warehouse.read(training.HOLDOUT_SCORES))


def model_calibration(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    bands: int = 10
) -> DataFrame:
    """Return the observed holdout win rate for each band of the saved model's predicted win probability."""
    warehouse = warehouse_with_model(spark, data_dir, warehouse_dir)
    return training.calibration(warehouse.read(training.HOLDOUT_SCORES), bands)


def model_feature_importance(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    top: int = 10
) -> DataFrame:
    """Return the saved model's most important features."""
    warehouse = warehouse_with_model(spark, data_dir, warehouse_dir)
    return forest.get_top_importances(
        spark, store.load_model(warehouse) if store.has_model(warehouse) else None, top
    )


def validate_candidate_profiles(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply defaults to the prediction requests and store valid and invalid requests separately."""
    lake = Lakehouse(spark, data_dir, warehouse_dir)
    return requests.route_requests(
        lake.warehouse, lake.inputs.read("candidate_profiles")
    ).drop("submitted_at")


def score_candidate_profiles(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Score the valid prediction requests with the saved model."""
    lake = Lakehouse(spark, data_dir, warehouse_dir)
    model = store.load_model(warehouse_with_model(spark, data_dir, warehouse_dir))
    return requests.score_requests(
        lake.warehouse, lake.inputs.read("candidate_profiles"), model
    )


def stratified_split(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Assign each gold row to train or test in an 80/20 split stratified by ``won``."""
    return split.with_split(
        _select_gold_columns(
            Lakehouse(spark, data_dir, warehouse_dir), *GOLD_IDS, "year", "won"
        )
    )


def numeric_feature_matrix(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the thirteen numeric features for all gold rows, imputed and scaled, with balanced class weights."""
    gold = _select_gold_columns(
        Lakehouse(spark, data_dir, warehouse_dir), *GOLD_IDS, "won", *NUMERIC_INPUTS
    )
    return features.build_scaled_matrix(gold, *features.fit_numeric_scales(gold))


def category_encoding(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the one-hot indices for each valid request, using an encoding fitted on the gold table."""
    lake = Lakehouse(spark, data_dir, warehouse_dir)
    validated = requests.validate_requests(lake.inputs.read("candidate_profiles"))
    return features.category_slots(
        _select_gold_columns(lake, *PROFILE_FIELDS), validated.filter("valid")
    )


def backtest_latest_election(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Train on earlier elections and predict the winner of each contest in the latest one."""
    lake = Lakehouse(spark, data_dir, warehouse_dir)
    return training.backtest(
        _select_gold_columns(lake, *GOLD_IDS, *CONTEST_KEY, "won", *PROFILE_FIELDS)
    )


def logistic_baseline(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the odds ratios of a logistic regression baseline, per standard deviation of each numeric feature."""
    lake = Lakehouse(spark, data_dir, warehouse_dir)
    return training.odds_ratios(
        _select_gold_columns(lake, *GOLD_IDS, "won", *NUMERIC_INPUTS)
    )
