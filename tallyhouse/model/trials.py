"""Warehouse resolution for model jobs, including trial runs, which have no warehouse directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.lakehouse import INPUT_BY_BRONZE_TABLE, Lakehouse
from tallyhouse.model.store import has_model
from tallyhouse.model.training import train_and_save
from tallyhouse.schemas import GOLD_CANDIDATES
from tallyhouse.session import get_checkpoint_dir
from tallyhouse.sources.inputs import Inputs
from tallyhouse.warehouse import Warehouse


def model_lakehouse(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> Lakehouse:
    """Return the lakehouse for a model job. Trial runs with the same application and inputs share a warehouse."""
    if warehouse_dir:
        return Lakehouse(spark, data_dir, warehouse_dir)
    fingerprint = Inputs(spark, data_dir).fingerprint(
        *INPUT_BY_BRONZE_TABLE.values(), "party_aliases", "state_aliases"
    )
    trial_dir = f"{get_checkpoint_dir(spark)}/model-{spark.sparkContext.applicationId}-{fingerprint}"
    return Lakehouse(spark, data_dir, trial_dir, is_trial=True)


def train_on_gold(lakehouse: Lakehouse) -> DataFrame:
    lakehouse.require(GOLD_CANDIDATES)
    return train_and_save(lakehouse.warehouse)


def warehouse_with_model(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> Warehouse:
    """Return the warehouse, which may have no saved model. Only trial runs train one when it is missing."""
    lakehouse = model_lakehouse(spark, data_dir, warehouse_dir)
    if lakehouse.is_trial and not has_model(lakehouse.warehouse):
        train_on_gold(lakehouse)
    return lakehouse.warehouse
