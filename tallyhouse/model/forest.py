"""The random forest that predicts winners: training, scoring and feature importances."""

import math
from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.model.features import (
    Scale,
    build_encoding_stages,
    fit_categories,
    fit_numeric_scales,
    slot_names,
)
from tallyhouse.model.split import SEED
from tallyhouse.model.trees import train_random_forest
from tallyhouse.operators.frames import cached, create_local_df
from tallyhouse.schemas import GOLD_IDS
from tallyhouse.session import run_concurrently

TREES = 100
# Each level costs a pass over the training data, and deeper trees barely improve ranking on the holdout set.
MAX_DEPTH = 8
# MLlib's trainer stores a four-byte bin index per feature per row, regardless of sparsity.
# When rows * features exceeds this limit, use the sparse trainer instead.
MAX_DENSE_SLOTS = 160_000_000
DENSE_TASKS = 8


def _round_scale(scale: Scale) -> Scale:
    """Round off the last digits, which depend on summation order and could push a value across a split threshold."""
    return replace(
        scale,
        mean=float(f"{scale.mean:.9g}"),
        deviation=float(f"{scale.deviation:.9g}"),
    )


def fit_forest(train: DataFrame) -> PipelineModel | None:
    """Fit the preprocessing and the forest on the given gold rows only. Return None if either class is missing.

    Training is deterministic on any cluster: rows are partitioned and sorted by id because the forest samples
    per partition, and weights are rounded to binary fractions so that their sums are exact.
    """
    classifier = RandomForestClassifier(
        featuresCol="encoded",
        labelCol="won",
        weightCol="weight",
        numTrees=TREES,
        maxDepth=MAX_DEPTH,
        seed=SEED,
    )
    (scales, class_counts), categories = run_concurrently(
        train.sparkSession,
        lambda: fit_numeric_scales(train, classifier.getMaxBins() - 1),
        lambda: fit_categories(train),
    )
    if not class_counts.has_both:
        return None
    scales = [_round_scale(scale) for scale in scales]
    stages = build_encoding_stages(scales, list(categories))
    if class_counts.total * (len(scales) + len(categories)) > MAX_DENSE_SLOTS:
        scaler, _, assembler = stages
        thresholds = dict(
            zip(
                assembler.getInputCols()[:-1],
                map(Scale.thresholds, scales),
                strict=True,
            )
        )
        forest = train_random_forest(
            classifier,
            scaler.transform(train),
            thresholds,
            list(categories),
            class_counts,
        )
        return PipelineModel([*stages, forest])
    partitioned_df = train.repartition(DENSE_TASKS, *GOLD_IDS).sortWithinPartitions(
        *GOLD_IDS
    )
    weight = (F.rint(class_counts.weight() * 4096) / 4096).alias("weight")
    with cached(
        PipelineModel(stages).transform(partitioned_df).select("encoded", "won", weight)
    ) as encoded_df:
        return PipelineModel([*stages, classifier.fit(encoded_df)])


def with_win_probability(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``win_probability``, from 0 to 1, to rows that have the fifteen feature columns."""
    return model.transform(rows).select(
        *rows.columns, vector_to_array("probability")[1].alias("win_probability")
    )


def get_feature_importances(model: PipelineModel) -> dict[str, float]:
    """Return each encoded feature's share of the forest's decrease in Gini impurity."""
    *encoding_stages, forest = model.stages
    return dict(
        zip(
            slot_names(encoding_stages),
            forest.featureImportances.toArray().tolist(),
            strict=True,
        )
    )


def get_top_importances(
    spark: SparkSession, model: PipelineModel | None, top: int
) -> DataFrame:
    """Return the ``top`` features by importance, breaking ties by name. The result is empty if there is no model."""
    importances = (
        sorted(
            get_feature_importances(model).items(), key=lambda item: (-item[1], item[0])
        )
        if model
        else []
    )
    ranked = [(rank, *item) for rank, item in enumerate(importances[:top], start=1)]
    return create_local_df(
        spark, ranked, {"rank": "int", "feature": "string", "importance": "double"}
    )
