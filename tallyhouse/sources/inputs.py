"""Read the data folder, which has one ``<name>.parquet`` file or folder per table in ``schemas.INPUTS``."""

import hashlib
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.files import get_content_summary, glob_paths, escape_glob
from tallyhouse.operators.joins import AliasLookup
from tallyhouse.schemas import INPUTS, Columns, to_ddl
from tallyhouse.sources.headers import HeaderRules, load_header_rules


def read_parquet_stream(
    spark: SparkSession, pattern: str, columns: Columns, files_per_batch: int | None
) -> DataFrame:
    """Stream existing and newly arriving Parquet files that match a Hadoop glob pattern."""
    reader = spark.readStream.schema(to_ddl(columns)).option(
        "recursiveFileLookup", "true"
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(pattern)


class Inputs:
    """Reader for upstream tables: preloaded rows, raw files, scoring requests and lookups."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def has(self, name: str) -> bool:
        return bool(glob_paths(self.spark, self.folder, f"{name}.parquet"))

    def read(self, name: str, infer_schema: bool = False) -> DataFrame:
        """Read a table with its declared schema, or with the schema of its files if ``infer_schema`` is set."""
        reader = (
            self.spark.read
            if infer_schema
            else self.spark.read.schema(to_ddl(INPUTS[name]))
        )
        return reader.parquet(f"{escape_glob(self.folder)}/{name}.parquet")

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream a table's existing and newly arriving files with its declared schema."""
        # Using a glob lets the path be a single file or a folder, and it doesn't have to exist yet.
        pattern = f"{escape_glob(self.folder)}/{{{name}}}.parquet"
        return read_parquet_stream(self.spark, pattern, INPUTS[name], files_per_batch)

    def fingerprint(self, *names: str) -> str:
        """Return a hash that changes when any of the given tables changes."""
        summaries = [
            get_content_summary(self.spark, f"{self.folder}/{name}.parquet")
            for name in names
        ]
        return hashlib.sha256(repr((self.folder, summaries)).encode()).hexdigest()[:24]

    @cached_property
    def parties(self) -> AliasLookup:
        return AliasLookup(self.read("party_aliases"))

    @cached_property
    def states(self) -> AliasLookup:
        return AliasLookup(self.read("state_aliases"))

    @cached_property
    def headers(self) -> dict[str, HeaderRules]:
        return load_header_rules(self.read("header_aliases"))
