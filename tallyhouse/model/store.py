"""Versioned storage for a warehouse's win model. A new version replaces the current one only once fully written."""

import uuid

from pyspark.ml import PipelineModel

from tallyhouse.errors import ModelMissingError
from tallyhouse.operators.frames import create_local_df
from tallyhouse.schemas import TableSpec
from tallyhouse.warehouse import Warehouse

CURRENT_MODEL = TableSpec("ops.current_model", {"version": "string"})


def has_model(warehouse: Warehouse) -> bool:
    return warehouse.table(CURRENT_MODEL).exists()


def save_model(warehouse: Warehouse, model: PipelineModel) -> str:
    """Save the forest and its preprocessing stages to a new directory and return the version to verify and publish."""
    version = f"win-{uuid.uuid4().hex}"
    model.save(warehouse.folder("models", version))
    return version


def publish_model(warehouse: Warehouse, version: str) -> None:
    """Set a saved version as the current model for scoring."""
    warehouse.table(CURRENT_MODEL).replace(
        create_local_df(warehouse.spark, [(version,)], CURRENT_MODEL.columns)
    )


def require_model(warehouse: Warehouse) -> None:
    if not has_model(warehouse):
        raise ModelMissingError(
            f"No win model is saved in {warehouse.root}; run train_win_model first"
        )


def load_model(warehouse: Warehouse, version: str | None = None) -> PipelineModel:
    """Load the given model version, defaulting to the published one."""
    if version is None:
        require_model(warehouse)
        version = warehouse.read(CURRENT_MODEL).first().version
    return PipelineModel.load(warehouse.folder("models", version))
