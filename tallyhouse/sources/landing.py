"""Ingest files from the landing folder and classify them by file name."""

import re
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.files import escape_glob, walk
from tallyhouse.operators.merge import filter_new_rows
from tallyhouse.operators.ranking import number_rows
from tallyhouse.schemas import LANDED_FILES
from tallyhouse.session import read_many_files
from tallyhouse.sources.csv_files import is_utf8
from tallyhouse.warehouse import Table, Warehouse

# File name patterns for each kind of source file; the first matching kind takes precedence.
NAME_PATTERNS = {
    "results": ("*All_States*GE*", "*lok*sabha*"),
    "census": ("*census*", "*Census*", "*pca*", "*PCA*"),
    "affidavits": ("*affidavit*", "*adr*", "*ADR*"),
    "opendata": ("*datagov*", "*data_gov*", "*voter*turnout*"),
}

_ARRIVAL_ORDER = ["landed_at", "path"]


def _is_csv() -> Column:
    return F.col("file_name").endswith(".csv")


def _matches_name_pattern(kind: str) -> Column:
    alternatives = "|".join(
        ".*".join(map(re.escape, pattern.split("*"))) for pattern in NAME_PATTERNS[kind]
    )
    return F.col("file_name").rlike(rf"(?s)\A(?:{alternatives})\z")


def infer_kind_from_name() -> Column:
    """Infer a file's kind from ``file_name``, regardless of format; null if no pattern matches."""
    return F.coalesce(
        *(F.when(_matches_name_pattern(kind), kind) for kind in NAME_PATTERNS)
    )


def filter_result_files(files: DataFrame) -> DataFrame:
    return files.filter(_is_csv() & _matches_name_pattern("results"))


def with_kind(files: DataFrame) -> DataFrame:
    """Add the ``kind`` of each CSV file. Unrecognised ones default to results if no CSV matches a results pattern."""
    fallback = "results" if filter_result_files(files).isEmpty() else None
    return files.withColumn(
        "kind", F.when(_is_csv(), F.coalesce(infer_kind_from_name(), F.lit(fallback)))
    )


def filter_files_by_name(files: DataFrame, file_name: str) -> DataFrame:
    matching_files = files.filter(F.col("file_name") == file_name)
    if matching_files.isEmpty():
        raise FileNotFoundError(f"No landed file is named {file_name!r}")
    return matching_files


def select_files(
    files: DataFrame, kind: str, file_name: str | None = None
) -> DataFrame:
    """Select all CSV files of the given kind or, if ``file_name`` is set, any files with that exact name."""
    if file_name is not None:
        return filter_files_by_name(files, file_name)
    if kind == "results":
        return with_kind(files).filter(F.col("kind") == kind)
    return files.filter(_is_csv() & (infer_kind_from_name() == kind))


def get_encoding_name(is_valid_utf8: Column) -> Column:
    return F.when(~is_valid_utf8, "latin-1").otherwise("utf-8")


def build_file_catalog(files: DataFrame) -> DataFrame:
    """Return the kind, text encoding and size of every landed file."""
    return with_kind(files).select(
        "file_id",
        "file_name",
        "kind",
        get_encoding_name(is_utf8(F.col("content"))).alias("encoding"),
        F.length("content").cast("bigint").alias("size_bytes"),
    )


def _assign_file_ids(table: Table, files: DataFrame, max_file_id: int) -> DataFrame:
    """Return the new and modified files with ids assigned in arrival order, starting after ``max_file_id``."""
    new_files = number_rows(
        filter_new_rows(files.select(*_ARRIVAL_ORDER), table, _ARRIVAL_ORDER),
        _ARRIVAL_ORDER,
        "place",
    )
    file_name = F.substring_index("path", "/", -1).alias("file_name")
    return new_files.select(
        (F.col("place") + max_file_id).alias("file_id"), file_name, *_ARRIVAL_ORDER
    )


def ingest_folder(warehouse: Warehouse, folder: str, max_file_id: int) -> DataFrame:
    """Copy a folder's new and modified files into the landing table and return their ids and paths."""
    table = warehouse.table(LANDED_FILES)
    reader = warehouse.spark.read.format("binaryFile").option(
        "recursiveFileLookup", "true"
    )
    files = reader.load(escape_glob(folder)).withColumnRenamed(
        "modificationTime", "landed_at"
    )
    new_files = _assign_file_ids(table, files, max_file_id)
    if not new_files.isEmpty():
        table.append(files.join(new_files, _ARRIVAL_ORDER))
    return new_files


def register_path(warehouse: Warehouse, path: str, max_file_id: int) -> DataFrame:
    """Register a file, or all files under a folder, without copying them; return (file_id, file_name, path).

    A previously registered, unchanged file keeps its id, which loaders use to detect that it is already loaded.
    """
    table = warehouse.table(LANDED_FILES)
    files = read_many_files(
        warehouse.spark, partial(walk, location=path)
    ).withColumnRenamed("changed_at", "landed_at")
    new_files = _assign_file_ids(table, files, max_file_id)
    if not new_files.isEmpty():
        table.append(new_files)
    return (
        table.read()
        .join(files, _ARRIVAL_ORDER, "left_semi")
        .select("file_id", "file_name", "path")
    )
