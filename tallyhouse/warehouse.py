"""Warehouse tables stored as Parquet directories under ``<root>/<layer>/<table>``.

Spark's overwrite mode deletes a table before writing the new data, and its append mode is not atomic. Each
write therefore goes to a new numbered subdirectory and is committed once Spark adds its ``_SUCCESS`` marker.
A job that fails midway leaves the table unchanged, a job can read the table it overwrites, and
no data is ever deleted. Assumes a single writer process per table at a time.
"""

import re
import time
import uuid
from collections.abc import Collection, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.files import (
    exists,
    glob_paths,
    escape_glob,
    read_text_file,
    write_text_file,
)
from tallyhouse.naming import register_table, get_registered_location
from tallyhouse.operators.frames import conform_to_schema, create_local_df
from tallyhouse.schemas import TableSpec, to_ddl
from tallyhouse.session import run_concurrently
from tallyhouse.sources.inputs import read_parquet_stream

# Write kinds: empty table creation, full overwrite, file-level replacement, and append.
CREATED = "created"
WHOLE = "whole"
PATCH = "patch"
ADDED = "added"
# Column holding each row's source file path, relative to the table directory.
FILE_COLUMN = "stored_in"


class Write(NamedTuple):
    number: int
    kind: str
    folder: str


class Table:
    """A versioned Parquet table in the warehouse."""

    def __init__(self, spark: SparkSession, spec: TableSpec, path: str):
        self.spark = spark
        self.spec = spec
        self.path = path

    def exists(self) -> bool:
        return any(self._writes())

    def is_blank(self) -> bool:
        """Return whether the table is missing or was created but never written to, without scanning data."""
        return all(write.kind == CREATED for write in self._writes())

    def read(self) -> DataFrame:
        """Return the current snapshot, or an empty DataFrame if the table does not exist."""
        return self.read_paths(self.current_paths()).drop(FILE_COLUMN)

    def read_paths(self, paths: Collection[str]) -> DataFrame:
        """Read the given directories or files of the table, adding ``FILE_COLUMN``."""
        if not paths:
            return create_local_df(
                self.spark, [], {**self.spec.columns, FILE_COLUMN: "string"}
            )
        reader = self.spark.read.option("basePath", self.path)
        has_open_schema = self.spec.open_ended
        reader = (
            reader.option("mergeSchema", "true")
            if has_open_schema
            else reader.schema(to_ddl(self.spec.columns))
        )
        df = reader.parquet(*(escape_glob(f"{self.path}/{path}") for path in paths))
        file_expr = f"'_write=' || substring_index(_metadata.file_path, '/_write=', -1) AS {FILE_COLUMN}"
        return (
            df.selectExpr("*", file_expr).drop("_write")
            if has_open_schema
            else df.selectExpr(*self.spec.columns, file_expr)
        )

    def files(self) -> set[str]:
        """Return the data files of the current snapshot, in the path format of ``FILE_COLUMN``."""
        return {
            "_write=" + file.rpartition("/_write=")[2]
            for file in self.read().inputFiles()
        }

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Return a streaming DataFrame of past and future appends."""
        append_glob = f"{escape_glob(self.path)}/_write=*-{ADDED}-*"
        return read_parquet_stream(
            self.spark, append_glob, self.spec.columns, files_per_batch
        )

    def count(self) -> int:
        return 0 if self.is_blank() else self.read().count()

    def create(self) -> None:
        """Create an empty table with the declared schema if it does not exist."""
        if not self.exists():
            self._save(self.read(), CREATED)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table, creating it and its layer's namespace if needed."""
        self._write(df, WHOLE)

    def replace_files(self, files: Collection[str], df: DataFrame) -> None:
        """Replace all rows in ``files`` with ``df``, leaving the other files unchanged."""
        self._write(df, PATCH, files)

    def append(self, df: DataFrame) -> None:
        """Append rows atomically, creating the table if needed."""
        self._write(df, ADDED)

    def compact(self) -> None:
        """Rewrite the table into well-sized files, e.g. after a stream has appended many micro-batches."""
        partition_cols = [self.spec.partition_by] if self.spec.partition_by else []
        self.replace(self.read().hint("rebalance", *partition_cols))

    def superseded(self) -> list[str]:
        """List directories that new readers no longer use, for the deployment's retention policy to expire."""
        active_dirs = {write.folder for write in self._current_writes()}
        stale_copies = sorted(
            path.name for path in glob_paths(self.spark, self.path, "copy-*")
        )[:-1]
        stale_writes = [
            write.folder for write in self._writes() if write.folder not in active_dirs
        ]
        return sorted(f"{self.path}/{folder}" for folder in stale_writes + stale_copies)

    def publish(self) -> None:
        """Register the table in the session catalog and refresh the entry after every subsequent write."""
        self.create()
        if not self._is_published():
            write_text_file(self.spark, f"{self.path}/_published", "")
        self._update_name()

    def has_current_name(self) -> bool:
        """Return whether the session catalog entry points to the latest table version."""
        return get_registered_location(self.spark, self.spec.name)[1] == next(
            (write.folder for write in self._writes()), ""
        )

    def _is_published(self) -> bool:
        return exists(self.spark, f"{self.path}/_published")

    def _update_name(self) -> None:
        """Point the catalog entry at the latest write if it is a full overwrite, otherwise at a snapshot copy.

        An existing copy that is missing only the latest append is updated incrementally.
        """
        latest, *previous = self._current_writes()
        location, version = get_registered_location(self.spark, self.spec.name)
        if latest.kind == WHOLE:
            location = f"{self.path}/{latest.folder}"
        elif (
            latest.kind == ADDED
            and previous
            and previous[0].kind != WHOLE
            and previous[0].folder == version
        ):
            self.read_paths([latest.folder]).drop(FILE_COLUMN).write.parquet(
                location, "append", self.spec.partition_by
            )
        elif version != latest.folder:
            location = f"{self.path}/copy-{latest.number:08d}-{time.time_ns()}"
            self.read().write.parquet(location, partitionBy=self.spec.partition_by)
        register_table(
            self.spark, self.spec, self.read().schema, location, latest.folder
        )

    def _write(
        self, df: DataFrame, kind: str, replaced_files: Collection[str] = ()
    ) -> None:
        spec = self.spec
        if not spec.open_ended:
            df = conform_to_schema(df, spec.columns)
        if spec.partition_by:
            df = df.sortWithinPartitions(spec.partition_by, *spec.sort_by)
        self._save(df, kind, spec.partition_by, replaced_files)
        if self._is_published():
            self._update_name()

    def _save(
        self,
        df: DataFrame,
        kind: str,
        partition_by: str | None = None,
        replaced_files: Collection[str] = (),
    ) -> None:
        write_number = next((write.number for write in self._writes()), 0) + 1
        folder = f"_write={write_number:08d}-{kind}-{uuid.uuid4().hex[:12]}"
        if kind == PATCH:
            write_text_file(
                self.spark, f"{self.path}/_retired/{folder}", "\n".join(replaced_files)
            )
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(f"{self.path}/{folder}", partitionBy=partition_by)

    def _writes(self) -> Iterator[Write]:
        """Yield committed writes, newest first. ``_SUCCESS`` markers are checked lazily."""
        for folder in sorted(
            (path.name for path in glob_paths(self.spark, self.path, "_write=*")),
            reverse=True,
        ):
            if exists(self.spark, f"{self.path}/{folder}/_SUCCESS"):
                write_number, kind, _ = folder.removeprefix("_write=").split("-")
                yield Write(int(write_number), kind, folder)

    def _current_writes(self) -> Iterator[Write]:
        for write in self._writes():
            yield write
            if write.kind == WHOLE:
                return

    def current_paths(self) -> list[str]:
        """List write directories from the last full overwrite on, expanding patched ones to their remaining files."""
        paths, replaced_files = [], set()
        for write in self._current_writes():
            if any(file.startswith(write.folder) for file in replaced_files):
                data_files = glob_paths(
                    self.spark,
                    self.path,
                    f"{write.folder}/{'*/' if self.spec.partition_by else ''}part-*",
                )
                paths += sorted(
                    {
                        write.folder + str(file).rpartition(write.folder)[2]
                        for file in data_files
                    }
                    - replaced_files
                )
            elif write.kind != CREATED:
                paths.append(write.folder)
            if write.kind == PATCH:
                replaced_files.update(
                    read_text_file(
                        self.spark, f"{self.path}/_retired/{write.folder}"
                    ).splitlines()
                )
        return paths


class Warehouse:
    """Root directory for the table layers, the saved model and the streaming checkpoints."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def folder(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def table(self, spec: TableSpec) -> Table:
        if not re.fullmatch(r"[a-z]+\.[A-Za-z]\w*", spec.name, re.ASCII):
            raise ValueError(
                f"A table is named layer.name in letters, digits and underscores: {spec.name!r}"
            )
        return Table(self.spark, spec, self.folder(*spec.name.split(".")))

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def create(self, *specs: TableSpec) -> None:
        """Create any of the given tables that do not exist, along with their layer namespaces."""
        run_concurrently(self.spark, *(self.table(spec).create for spec in specs))
