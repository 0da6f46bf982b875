"""Prediction requests: default values, input validation, and scoring with the saved model."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import true_condition_names
from tallyhouse.functions.numbers import nan_to_null
from tallyhouse.model.forest import with_win_probability
from tallyhouse.schemas import INPUTS, PROFILE_FIELDS, TableSpec, pick_columns
from tallyhouse.session import materialize, run_concurrently
from tallyhouse.warehouse import Warehouse

# Default values for fields missing from a request.
DEFAULTS = {
    "party": "IND",
    "education": "Graduate",
    "criminal_cases": 0,
    "serious_criminal_cases": 0,
    "turnout_percentage": 65.0,
    "total_candidates": 10,
}
# SQL predicates that are true when a field is out of range.
VIOLATION_CONDITIONS = {
    "criminal_cases": "criminal_cases < 0",
    "serious_criminal_cases": "serious_criminal_cases < 0",
    "turnout_percentage": "turnout_percentage NOT BETWEEN 0 AND 100",
    "total_candidates": "total_candidates < 2",
}

_VALIDATED_COLUMNS = {
    **INPUTS["candidate_profiles"],
    "errors": "array<string>",
    "valid": "boolean",
}
_PASSTHROUGH_COLUMNS = [
    "profile_id",
    "party",
    "education",
    "criminal_cases",
    "turnout_percentage",
    "total_candidates",
]
VALID_REQUESTS = TableSpec("serving.valid_requests", _VALIDATED_COLUMNS)
REJECTED_REQUESTS = TableSpec("serving.rejected_requests", _VALIDATED_COLUMNS)
PROFILE_SCORES = TableSpec(
    "serving.profile_scores",
    {
        **pick_columns(_VALIDATED_COLUMNS, _PASSTHROUGH_COLUMNS),
        "prediction": "string",
        "win_probability": "double",
        "lose_probability": "double",
    },
)


def validate_requests(profiles: DataFrame) -> DataFrame:
    """Deduplicate requests, fill in defaults, and add ``errors`` (the out-of-range fields) and a ``valid`` flag."""
    cleaned_doubles = {
        name: nan_to_null(F.col(name))
        for name, dtype in PROFILE_FIELDS.items()
        if dtype == "double"
    }
    errors = true_condition_names(
        {field: F.expr(condition) for field, condition in VIOLATION_CONDITIONS.items()}
    )
    filled_df = profiles.distinct().withColumns(cleaned_doubles).fillna(DEFAULTS)
    return filled_df.withColumn("errors", errors).withColumn(
        "valid", F.size("errors") == 0
    )


def _write_accepted_and_rejected(
    warehouse: Warehouse,
    validated_df: DataFrame,
    spec: TableSpec,
    accepted_df: DataFrame,
) -> None:
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(spec).replace(accepted_df),
        lambda: warehouse.table(REJECTED_REQUESTS).replace(
            validated_df.filter("NOT valid")
        ),
    )


def route_requests(warehouse: Warehouse, profiles: DataFrame) -> DataFrame:
    """Write valid and rejected requests to separate tables and return the union of both tables."""
    validated_df = materialize(validate_requests(profiles))
    _write_accepted_and_rejected(
        warehouse, validated_df, VALID_REQUESTS, validated_df.filter("valid")
    )
    return warehouse.read(VALID_REQUESTS).unionByName(warehouse.read(REJECTED_REQUESTS))


def with_predictions(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """Add a WIN or LOSE prediction and both probabilities as percentages. Defaults must already be filled in."""
    probability = F.col("win_probability")
    win_pct = F.round(100 * probability, 2)
    prediction_columns = {
        "prediction": F.when(probability > 0.5, "WIN").otherwise("LOSE"),
        "win_probability": win_pct,
        "lose_probability": F.round(100 - win_pct, 2),
    }
    return with_win_probability(model, requests).withColumns(prediction_columns)


def score_requests(
    warehouse: Warehouse, profiles: DataFrame, model: PipelineModel
) -> DataFrame:
    """Score valid requests, write invalid ones to the rejected table, and return the stored scores."""
    validated_df = materialize(validate_requests(profiles))
    _write_accepted_and_rejected(
        warehouse,
        validated_df,
        PROFILE_SCORES,
        with_predictions(model, validated_df.filter("valid")),
    )
    return warehouse.read(PROFILE_SCORES)
