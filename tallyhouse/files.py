"""Path and file utilities for any Hadoop-compatible file system available to the Spark session."""

import re
from contextlib import closing
from pathlib import PurePosixPath
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import replace_literal
from tallyhouse.operators.frames import create_local_df


def escape_glob(path: str) -> str:
    """Escape Hadoop glob metacharacters so the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _get_file_system_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def glob_paths(
    spark: SparkSession, directory: str, pattern: str
) -> list[PurePosixPath]:
    """List the paths under a directory that match a Hadoop glob pattern."""
    file_system, path = _get_file_system_and_path(
        spark, f"{escape_glob(directory)}/{pattern}"
    )
    return [
        PurePosixPath(status.getPath().toString())
        for status in file_system.globStatus(path) or []
    ]


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _get_file_system_and_path(spark, location)
    return file_system.exists(path)


def decode_uri_path(uri: Column) -> Column:
    return F.url_decode(replace_literal(uri, "+", "%2B"))


def strip_scheme(path: Column | str) -> Column:
    return F.regexp_replace(path, r"^[\w+.-]+:/*", "")


def _input_files(df: DataFrame) -> DataFrame:
    """Return ``df.inputFiles()`` as a DataFrame with a ``path`` column, avoiding a JVM call per file."""
    spark = df.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    uri_dataset = spark._jsparkSession.createDataset(
        uris, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(uri_dataset.toDF(), spark).select(
        decode_uri_path(F.col("value")).alias("path")
    )


def walk(spark: SparkSession, location: str) -> DataFrame:
    """Return (path, changed_at) for a file, or for every file under a directory. Listing runs on the executors.

    Like Spark's readers, this skips hidden paths, whose names start with a dot or an underscore,
    and Hadoop's in-progress copies, whose names end in ``._COPYING_``.
    """
    if not exists(spark, location):
        raise FileNotFoundError(f"There is no file or folder {location}")
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(escape_glob(location))
    )
    non_empty_files = files.select(
        "path", F.unix_millis("modificationTime").alias("changed_at")
    )
    # The binaryFile reader lists empty files but returns no rows for them.
    listed_files = (
        _input_files(files)
        .filter(~F.col("path").rlike(r"/_[^=/]*\z"))
        .withColumn("place", strip_scheme("path"))
    )
    empty_files = listed_files.join(
        non_empty_files.select(strip_scheme("path").alias("place")).hint("merge"),
        "place",
        "left_anti",
    )
    file_system = _get_file_system_and_path(spark, location)[0]
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    statuses = (
        file_system.getFileStatus(hadoop_path(path))
        for (path,) in empty_files.select("path").collect()
    )
    empty_file_rows = [
        (status.getPath().toString(), status.getModificationTime())
        for status in statuses
    ]
    all_files = non_empty_files.unionByName(
        create_local_df(spark, empty_file_rows, dict(non_empty_files.dtypes))
    )
    return all_files.withColumn("changed_at", F.timestamp_millis("changed_at"))


def write_text_file(spark: SparkSession, location: str, text: str) -> None:
    """Write a short string to a new file."""
    file_system, path = _get_file_system_and_path(spark, location)
    with closing(file_system.create(path, False)) as stream:
        stream.write(text.encode())


def read_text_file(spark: SparkSession, location: str) -> str:
    file_system, path = _get_file_system_and_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


class ContentSummary(NamedTuple):
    changed_at: int
    files: int
    size_bytes: int


def get_content_summary(spark: SparkSession, location: str) -> ContentSummary:
    """Return the modification time, file count and total size of a file or directory."""
    file_system, path = _get_file_system_and_path(spark, location)
    summary = file_system.getContentSummary(path)
    return ContentSummary(
        file_system.getFileStatus(path).getModificationTime(),
        summary.getFileCount(),
        summary.getLength(),
    )
