"""Win model training and evaluation: holdout metrics, backtesting, and a linear baseline."""

import logging
import math
from collections import Counter

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import JobFailedError
from tallyhouse.model.features import (
    ClassCounts,
    fit_numeric_scales,
    build_scaled_matrix,
)
from tallyhouse.model.forest import fit_forest, with_win_probability
from tallyhouse.model.split import with_split
from tallyhouse.model.store import load_model, publish_model, save_model
from tallyhouse.operators.frames import create_local_df
from tallyhouse.operators.groups import with_group_totals
from tallyhouse.schemas import (
    GOLD_CANDIDATES,
    GOLD_IDS,
    PROFILE_FIELDS,
    SEAT_KEY,
    TableSpec,
    pick_columns,
)
from tallyhouse.session import materialize, run_concurrently
from tallyhouse.warehouse import Warehouse

log = logging.getLogger(__name__)

HOLDOUT_SCORES = TableSpec(
    "gold.holdout_scores",
    {
        **pick_columns(GOLD_CANDIDATES.columns, [*GOLD_IDS, "won"]),
        "win_probability": "double",
        "prediction": "int",
    },
)
REPORT_COLUMNS = {
    "label": "string",
    **dict.fromkeys(["support", "predicted", "correct"], "bigint"),
    **dict.fromkeys(["precision", "recall", "f1", "accuracy"], "double"),
}
RIDGE_PENALTY = 0.005


def _score_rows(model: PipelineModel | None, rows: DataFrame) -> DataFrame:
    """Add a ``win_probability`` column. The result is empty if ``model`` is None."""
    if model is None:
        return rows.filter(F.lit(False)).withColumn(
            "win_probability", F.lit(None).cast("double")
        )
    return with_win_probability(model, rows)


def _score_holdout(model: PipelineModel | None, split_df: DataFrame) -> DataFrame:
    prediction = (F.col("win_probability") > 0.5).cast("int")
    scored_df = _score_rows(model, split_df.filter("split = 'test'")).withColumn(
        "prediction", prediction
    )
    return scored_df.select(*HOLDOUT_SCORES.columns)


def _checksum(scores: DataFrame) -> int:
    return scores.agg(F.bit_xor(F.xxhash64(*GOLD_IDS, "win_probability"))).first()[0]


def _log_training_metrics(features: DataFrame, scores: DataFrame) -> None:
    class_counts = ClassCounts.of(features)
    report = {row.label: row for row in evaluation_report(scores).collect()}
    test_count = report["macro"].support if report else 0
    won_pct = 100 * class_counts.won / class_counts.total
    log.info("%.2f%% of the candidates won and %.2f%% lost", won_pct, 100 - won_pct)
    log.info(
        "%d train rows and %d test rows", class_counts.total - test_count, test_count
    )
    if won_row := report.get("won"):
        metrics = won_row.accuracy, won_row.precision, won_row.recall
        log.info("Holdout accuracy %.4f, precision %.4f, recall %.4f", *metrics)


def train_and_save(warehouse: Warehouse) -> DataFrame:
    """Train on the stored gold table, then write and return the holdout scores.

    The model is published only after its reloaded copy reproduces those scores. If the training
    set is missing a class, nothing is saved and the result is empty.
    """
    # Stored files are immutable, so every pass sees the same rows and reads only the columns it needs.
    split_df = with_split(
        warehouse.read(GOLD_CANDIDATES).select(*GOLD_IDS, "won", *PROFILE_FIELDS)
    )
    model = fit_forest(split_df.filter("split = 'train'"))
    if model is None:
        log.warning(
            "No model was trained: the training rows need both winners and losers"
        )
        return _score_holdout(None, split_df)

    def score_and_log_metrics() -> DataFrame:
        scores = materialize(_score_holdout(model, split_df))
        _log_training_metrics(split_df, scores)
        return scores

    def save_and_rescore() -> tuple[str, int]:
        version = save_model(warehouse, model)
        return version, _checksum(
            _score_holdout(load_model(warehouse, version), split_df)
        )

    scores, (version, reloaded_checksum) = run_concurrently(
        warehouse.spark, score_and_log_metrics, save_and_rescore
    )
    if reloaded_checksum != _checksum(scores):
        raise JobFailedError(
            f"The saved model {version} doesn't reproduce the holdout scores"
        )
    warehouse.table(HOLDOUT_SCORES).replace(scores)
    publish_model(warehouse, version)
    return warehouse.read(HOLDOUT_SCORES)


def _safe_divide(part: int, whole: int) -> float:
    return part / whole if whole else 0.0


def evaluation_report(scores: DataFrame) -> DataFrame:
    """Compute per-class precision, recall and F1, their macro and support-weighted averages, and accuracy."""
    confusion_rows = scores.groupBy("won", "prediction").count().collect()
    confusion = Counter(
        {(won, prediction): count for won, prediction, count in confusion_rows}
    )
    total = confusion.total()
    total_correct = confusion[0, 0] + confusion[1, 1]
    if not total:
        return create_local_df(scores.sparkSession, [], REPORT_COLUMNS)

    counts, metrics = {}, {}
    for won, label in enumerate(("lost", "won")):
        correct = confusion[won, won]
        support = correct + confusion[won, 1 - won]
        predicted = correct + confusion[1 - won, won]
        counts[label] = support, predicted, correct
        metrics[label] = (
            _safe_divide(correct, predicted),
            _safe_divide(correct, support),
            _safe_divide(2 * correct, support + predicted),
        )
    for label, won_weight in {
        "macro": 0.5,
        "weighted": counts["won"][0] / total,
    }.items():
        metric_pairs = zip(metrics["lost"], metrics["won"], strict=True)
        counts[label] = total, total, total_correct
        metrics[label] = [
            lost * (1 - won_weight) + won * won_weight for lost, won in metric_pairs
        ]
    report_rows = [
        (label, *counts[label], *metrics[label], total_correct / total)
        for label in counts
    ]
    return create_local_df(scores.sparkSession, report_rows, REPORT_COLUMNS)


def calibration(scores: DataFrame, bands: int) -> DataFrame:
    """Compute the mean predicted probability and observed win rate for each non-empty, equal-width score band.

    The forest is trained with balanced class weights, so its scores overestimate the true win probability.
    """
    band = F.least(F.floor(F.col("win_probability") * bands), F.lit(bands - 1)).cast(
        "int"
    )
    return scores.groupBy(band.alias("band")).agg(
        F.count("*").alias("candidates"),
        F.avg("win_probability").alias("mean_probability"),
        F.avg("won").alias("share_that_won"),
    )


def backtest(features: DataFrame) -> DataFrame:
    """Train on earlier elections, score the latest one, and flag the top-scoring candidate in each contest."""
    latest_year = features.agg(F.max("year")).first()[0]
    output_columns = [*GOLD_IDS, *SEAT_KEY, "won", "win_probability"]
    model = fit_forest(features.filter(F.col("year") < F.lit(latest_year)))
    scored_df = materialize(
        _score_rows(model, features.filter(F.col("year") == F.lit(latest_year))).select(
            *output_columns
        )
    )
    rank_key = F.struct((-F.col("win_probability")).alias("doubt"), *GOLD_IDS)
    with_best_df = with_group_totals(
        scored_df, SEAT_KEY, {"best": F.min(rank_key)}, spread_by=GOLD_IDS
    )
    picks_df = with_best_df.select(
        *output_columns, (F.col("best") == rank_key).alias("picked")
    )
    contest_count, hit_rate = (
        picks_df.filter("picked").agg(F.count("*"), F.avg("won")).first()
    )
    log.info(
        "Backtest on %s: %.2f%% of the picks in %d contests won",
        latest_year,
        100 * (hit_rate or 0),
        contest_count,
    )
    return picks_df


def odds_ratios(features: DataFrame) -> DataFrame:
    """Compute numeric features' odds ratios per standard deviation using class-weighted ridge logistic regression."""
    scales, class_counts = fit_numeric_scales(features)
    coefficients = {}
    if class_counts.has_both:
        feature_names = [scale.column for scale in scales]
        assembler = VectorAssembler(inputCols=feature_names, outputCol="features")
        # Spark's L2 penalty is regParam / 2 times the sum of squared coefficients.
        regression = LogisticRegression(
            labelCol="won",
            weightCol="class_weight",
            regParam=2 * RIDGE_PENALTY,
            standardization=False,
            tol=1e-12,
            maxIter=500,
        )
        model = regression.fit(
            assembler.transform(build_scaled_matrix(features, scales, class_counts))
        )
        coefficients = dict(
            zip(feature_names, model.coefficients.toArray(), strict=True),
            intercept=model.intercept,
        )
    ratios = [(name, math.exp(value)) for name, value in coefficients.items()]
    return create_local_df(
        features.sparkSession, ratios, {"feature": "string", "odds_ratio": "double"}
    )
