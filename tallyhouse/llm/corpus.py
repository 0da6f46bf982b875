"""Readers for the corpus directory, which has one Parquet file or directory ``<name>.parquet`` per table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.files import escape_glob

NUM_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(
        f"{escape_glob(str(data_dir).rstrip('/'))}/{table_name}.parquet"
    )


def held_out() -> Column:
    """Return whether a row's ``doc_id`` is in the holdout fold (one of five), which is excluded from all training."""
    return F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0


def load_training_set(
    spark: SparkSession, data_dir: str, label_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return all documents and the ``label_col`` labels as (doc_id, label), excluding held-out labels."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    return read_table(spark, data_dir, "documents"), labels.select(
        "doc_id", F.col(label_col).alias("label")
    )
