"""Shared helpers for bronze loads: surrogate ids, load timestamps, overlong record quarantine and load reports."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.frames import cached
from tallyhouse.operators.merge import filter_new_rows
from tallyhouse.schemas import FILE_POSITION_FIELDS, TableSpec
from tallyhouse.sources.csv_files import parse_all_records
from tallyhouse.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

OVERLONG_RECORDS = TableSpec(
    "quarantine.overlong_records",
    {
        **FILE_POSITION_FIELDS,
        "file_name": "string",
        "kind": "string",
        "cells": "array<string>",
    },
)


@dataclass(frozen=True)
class LoadReport:
    """The number of rows a load added to a bronze table, and the table's resulting row count."""

    table: str
    loaded: int
    table_rows: int
    failed: bool = False


def build_load_report(table: Table, rows_before: int) -> LoadReport:
    rows_after = table.count()
    report = LoadReport(table.spec.name, rows_after - rows_before, rows_after)
    log.info(
        "%s: %d rows loaded, %d rows in all",
        report.table,
        report.loaded,
        report.table_rows,
    )
    return report


def with_sequence_number(sorted_df: DataFrame) -> DataFrame:
    """Add ``arrival``, a sequence number in row order. Gaps are allowed so tasks don't need to coordinate."""
    return sorted_df.withColumn("arrival", F.monotonically_increasing_id())


def append_with_surrogate_ids(table: Table, df: DataFrame) -> LoadReport:
    """Append rows with a load timestamp and surrogate ids in ``arrival`` order, above the current maximum id.

    The id is the table's first column.
    """
    id_column = next(iter(table.spec.columns))
    rows_before, max_id = (
        (0, None)
        if table.is_blank()
        else table.read().agg(F.count("*"), F.max(id_column)).first()
    )
    new_id = F.col("arrival") + (max_id or 0) + 1
    table.append(
        df.withColumns({id_column: new_id, "loaded_at": F.current_timestamp()})
    )
    return build_load_report(table, rows_before)


@contextmanager
def screened(warehouse: Warehouse, blocks: DataFrame, kind: str) -> Iterator[DataFrame]:
    """Quarantine CSV records that have more fields than headers, then yield the cached blocks.

    The quarantine table is written first because a file is never reprocessed once its rows have been appended.
    """
    quarantine = warehouse.table(OVERLONG_RECORDS)
    with cached(blocks):
        overlong_df = (
            parse_all_records(blocks).filter("overlong").withColumn("kind", F.lit(kind))
        )
        quarantine.append(filter_new_rows(overlong_df, quarantine, ["file_id"]))
        yield blocks
