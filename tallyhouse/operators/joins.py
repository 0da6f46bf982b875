"""Joins on nullable or skewed keys. A DataFrame is only broadcast after its size has been measured."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import with_null_guard, string_map_literal
from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.session import materialize

MAX_INLINED_ALIASES = 256
MAX_BROADCAST_BYTES = 32 * 2**20
# Keys with more rows than this are salted into buckets of roughly this size.
ROWS_PER_LANE = 100_000
MAX_SALT_BUCKETS = 20_000
# Keys beyond this limit each hold less than 1 / MAX_SALTED_KEYS of the rows and are not salted.
MAX_SALTED_KEYS = 10_000

_FIXED_WIDTH_TYPES = ("boolean", "int", "bigint", "double", "timestamp")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the key columns from the left side."""
    right_key_names = {key: f"_other_{key}" for key in keys}
    conditions = [
        F.equal_null(key, right_key) for key, right_key in right_key_names.items()
    ]
    return left.join(right.withColumnsRenamed(right_key_names), conditions, how).drop(
        *right_key_names.values()
    )


def total_bytes(rows: DataFrame) -> Column:
    """Build an aggregate that estimates in-memory size: 8 bytes per field, plus any variable-width data."""
    byte_lengths = [
        F.zeroifnull(F.octet_length(F.col(name).cast("string")))
        for name, dtype in rows.dtypes
        if dtype not in _FIXED_WIDTH_TYPES
    ]
    return sum_or_zero(sum(byte_lengths, F.lit(8 * (len(rows.columns) + 1))))


def broadcast_if_small(rows: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if the measured size is within the threshold; otherwise the join may shuffle."""
    return F.broadcast(rows) if size_bytes <= MAX_BROADCAST_BYTES else rows


class SizedFrame(NamedTuple):
    """A materialized DataFrame and its in-memory size."""

    rows: DataFrame
    size_bytes: int


def materialize_with_size(rows: DataFrame) -> SizedFrame:
    materialized = materialize(rows)
    return SizedFrame(
        materialized, materialized.agg(total_bytes(materialized)).first()[0]
    )


def _compute_salt_bucket_counts(
    key_counts: DataFrame, keys: Sequence[str], size: Column
) -> DataFrame:
    hot_keys = (
        key_counts.filter(size > ROWS_PER_LANE)
        .orderBy(size.desc())
        .limit(MAX_SALTED_KEYS)
    )
    return materialize(
        hot_keys.select(
            *keys,
            F.least(F.ceil(size / ROWS_PER_LANE), F.lit(MAX_SALT_BUCKETS)).alias(
                "_lanes"
            ),
        )
    )


def join_skewed(
    rows: DataFrame,
    lookup: DataFrame | SizedFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    size_column: str | None = None,
    estimate_sizes: Callable[[], DataFrame] | None = None,
) -> DataFrame:
    """Perform a null-safe inner or left join of ``rows``, which may be skewed, to ``lookup``, which is not.

    ``lookup`` is materialized, measured, and broadcast if small. Otherwise the join shuffles, and hot keys
    are salted using the ``spread_by`` columns. Detecting hot keys takes an extra scan of ``rows``, unless
    ``lookup`` has per-key row counts in ``size_column`` or ``estimate_sizes`` returns one row per key with
    an approximate ``count``. Sizes affect only the physical plan, never the result.
    """
    lookup, size_bytes = (
        lookup if isinstance(lookup, SizedFrame) else materialize_with_size(lookup)
    )
    if size_bytes <= MAX_BROADCAST_BYTES:
        return join_null_safe(rows, F.broadcast(lookup), keys, how)

    count_keys = estimate_sizes or rows.groupBy(*keys).count
    key_counts = lookup if size_column else count_keys()
    hot_keys = _compute_salt_bucket_counts(
        key_counts, keys, F.col(size_column or "count")
    )
    if hot_keys.isEmpty():
        return join_null_safe(rows, lookup.hint("merge"), keys, how)
    rows, lookup = (
        join_null_safe(side, F.broadcast(hot_keys), keys, "left")
        for side in (rows, lookup)
    )
    num_buckets = F.coalesce("_lanes", F.lit(1))
    salted = rows.withColumn("_lane", F.pmod(F.xxhash64(*spread_by), num_buckets)).drop(
        "_lanes"
    )
    replicated = lookup.withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    ).drop("_lanes")
    return join_null_safe(salted, replicated.hint("merge"), [*keys, "_lane"], how).drop(
        "_lane"
    )


class AliasLookup:
    """A two-column lookup table that maps unique aliases to canonical names.

    A small table is inlined as a map literal, which costs nothing when the output column is unused.
    A larger table is joined.
    """

    def __init__(self, table: DataFrame):
        head = table.limit(MAX_INLINED_ALIASES + 1).collect()
        self._map = (
            string_map_literal(dict(head)) if len(head) <= MAX_INLINED_ALIASES else None
        )
        self._table = table

    def look_up(self, rows: DataFrame, column: str, output_column: str) -> DataFrame:
        """Add ``output_column`` with the canonical name for ``column``, or null if no alias matches."""
        if self._map is None:
            return join_skewed(
                rows,
                self._table.toDF(column, output_column),
                [column],
                spread_by=rows.columns,
            )
        return rows.withColumn(output_column, F.try_element_at(self._map, column))

    def standardize(self, rows: DataFrame, column: str) -> DataFrame:
        """Replace aliases in ``column`` with canonical names, non-recursively. Other values are unchanged."""
        resolved = self.look_up(rows, column, "_standard")
        return resolved.withColumn(
            column, with_null_guard(column, F.coalesce("_standard", column))
        ).drop("_standard")
