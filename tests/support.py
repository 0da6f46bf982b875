"""Helpers for building small inputs and comparing results."""

import math
import os
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.frames import create_local_df
from tallyhouse.schemas import INPUTS

FIXED_TIMESTAMP = datetime(2024, 7, 1, tzinfo=UTC)
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def get_sample_folder(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def make_input_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an input table from partial rows.

    By default, IDs are sequential from 1, timestamps and the source file are fixed, and other columns are null.
    """
    columns = INPUTS[name]
    timestamps = {
        column: FIXED_TIMESTAMP
        for column, dtype in columns.items()
        if dtype == "timestamp"
    }
    id_column = next(iter(columns))
    records = [
        {id_column: row_id, "source_file": "a.csv", **timestamps, **row}
        for row_id, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: ARROW_TYPES[dtype] for name, dtype in columns.items()}),
    )


def make_input_df(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_input_table(name, rows))


def make_df(
    spark: SparkSession, rows: Iterable[tuple], **column_types: str
) -> DataFrame:
    """Create a multi-partition DataFrame with the given column types."""
    return create_local_df(spark, rows, column_types).repartition(3)


def candidate(
    name: str | None,
    seat: str = "Seat",
    state: str | None = "Alpha",
    year: int = 2019,
    **others,
) -> dict:
    """Build a row for the election results or candidate affidavits table."""
    return {
        "year": year,
        "state_name": state,
        "constituency_name": seat,
        "candidate_name": name,
        **others,
    }


def make_csv_file_row(name: str, *lines: str, **others) -> dict:
    """Build a row for the landed files table from CSV lines."""
    return {"file_name": name, "content": "\n".join(lines).encode(), **others}


def add_input(folder: Path, name: str, rows: Iterable[dict]) -> None:
    """Append rows to an input table in the data folder as a new Parquet file."""
    table_folder = Path(folder) / f"{name}.parquet"
    table_folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_input_table(name, rows),
        table_folder / f"{len(list(table_folder.iterdir())):04d}.parquet",
    )


def write_inputs(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to a data folder and return its path.

    Unless rows are given for them, alias lookup tables use the sample data and other tables are empty.
    """
    for name in INPUTS:
        default_rows = (
            read_input(get_sample_folder("sf0.001"), name)
            if name.endswith("_aliases")
            else []
        )
        add_input(folder, name, tables.get(name, default_rows))
    return str(folder)


def read_input(folder: str, name: str) -> list[dict]:
    return pq.read_table(Path(folder) / f"{name}.parquet").to_pylist()


def run_duckdb(folder: str, sql: str) -> pa.Table:
    connection = duckdb.connect()
    for name in INPUTS:
        path = Path(folder) / f"{name}.parquet"
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return pa.table(connection.sql(sql))


def to_records(rows: DataFrame | pa.Table | Iterable[dict]) -> list[dict]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return rows.to_pylist() if isinstance(rows, pa.Table) else list(rows)


def to_sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    records = to_records(rows.select(*columns) if columns else rows)
    return sorted(
        (tuple(row.values()) for row in records),
        key=lambda row: [(v is not None, v) for v in row],
    )


def _close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def _sort_key(row: dict) -> tuple:
    values = [value for _, value in sorted(row.items())]
    non_float_keys = [repr(value) for value in values if not isinstance(value, float)]
    return non_float_keys, [
        f"{value:.6e}" for value in values if isinstance(value, float)
    ]


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs contain the same rows, ignoring order and comparing floats with a 1e-9 tolerance."""
    actual, expected = (
        sorted(to_records(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _close(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"{mismatches} in {actual_row}"
    assert len(actual) == len(expected)
