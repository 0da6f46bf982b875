"""Idempotent table writes that are safe to retry after an interruption.

Key comparisons are null-safe. For partitioned tables, the keys include the partition column, so only
the partitions touched by the incoming rows are scanned. Only files that contain a changed key
are rewritten.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.frames import collect_at_most
from tallyhouse.operators.joins import total_bytes
from tallyhouse.operators.sieves import Lookup
from tallyhouse.session import materialize
from tallyhouse.warehouse import FILE_COLUMN, Table

MAX_PARTITIONS = 100_000


def filter_new_rows(source: DataFrame, table: Table, keys: Sequence[str]) -> DataFrame:
    """Return the source rows whose non-null key, usually a delivery ID, is not yet in the table.

    Appends are atomic, so appending only these rows loads each delivery exactly once.
    """
    if table.is_blank():
        return source
    # New deliveries usually have the highest IDs, so this lower bound lets the scan skip most existing rows.
    recent_keys = (
        table.read()
        .select(*keys)
        .filter(F.col(keys[0]) >= source.agg(F.min(keys[0])).scalar())
    )
    return source.join(recent_keys.distinct(), list(keys), "left_anti")


@dataclass(frozen=True)
class Footprint:
    """The partition predicate and key lookup that identify the target rows affected by a batch.

    Avoids shuffling unrelated target rows, regardless of batch size.
    """

    partitions: Column
    keys: Lookup

    @classmethod
    def of(
        cls, source: DataFrame, keys: Sequence[str], partition_by: str | None
    ) -> "Footprint":
        source_keys = source.select(*keys)
        if not partition_by:
            return cls(F.lit(True), Lookup.of(source_keys, keys))
        partition_sizes = source_keys.groupBy(partition_by).agg(
            F.count("*"), total_bytes(source_keys)
        )
        partition_stats = collect_at_most(partition_sizes, MAX_PARTITIONS, "partitions")
        partition_values = [value for value, _, _ in partition_stats]
        in_partitions = F.col(partition_by).isin(
            [value for value in partition_values if value is not None]
        )
        partition_filter = (
            in_partitions | F.isnull(partition_by)
            if None in partition_values
            else in_partitions
        )
        batch_stats = sum(count for _, count, _ in partition_stats), sum(
            size for _, _, size in partition_stats
        )
        return cls(partition_filter, Lookup.of(source_keys, keys, batch_stats))

    def matches(self, target: DataFrame) -> DataFrame:
        """Return the target rows whose key is in the batch."""
        return self.keys.join(target.filter(self.partitions), "left_semi")

    def others(self, target: DataFrame) -> DataFrame:
        """Return the target rows whose key is not in the batch."""
        return self.keys.join(target, "left_anti")


def _read_with_file_paths(table: Table) -> DataFrame:
    return table.read_paths(table.current_paths())


def _rewrite_files(
    table: Table, source: DataFrame, keys: Sequence[str], stale_rows: DataFrame
) -> None:
    """Replace the existing rows that ``stale_rows`` identifies by key and file path with ``source``."""
    files = [file for (file,) in stale_rows.select(FILE_COLUMN).distinct().collect()]
    if not files:
        table.append(source)
        return
    retained = Lookup.of(stale_rows.select(*keys), keys).join(
        table.read_paths(files).drop(FILE_COLUMN), "left_anti"
    )
    table.replace_files(files, retained.unionByName(source.select(*table.spec.columns)))


def upsert(
    table: Table,
    source: DataFrame,
    keys: Sequence[str],
    replaces: Column,
    keeping: Sequence[str] = (),
) -> DataFrame:
    """Upsert rows with unique keys in a single write and return the written keys with their ``action``.

    Unmatched rows are inserted. Matched rows are updated if the ``replaces`` condition holds; it can reference
    the existing row as the ``stored`` struct. Columns in ``keeping`` retain their existing non-null values.
    If there are no updates, the write is a plain append. ``source`` is scanned several times.
    """
    if table.is_blank():
        table.replace(source)
        return source.select(*keys, F.lit("inserted").alias("action"))
    existing = Footprint.of(source, keys, table.spec.partition_by).matches(
        _read_with_file_paths(table)
    )
    existing = materialize(
        existing.select(
            *keys, FILE_COLUMN, F.struct(*table.spec.columns).alias("stored")
        )
    )
    joined = Lookup.of(existing, keys).join(source, "left")
    action = F.when(F.isnull("stored"), "inserted").when(replaces, "updated")
    preserved = {column: F.coalesce(f"stored.{column}", column) for column in keeping}
    changes = materialize(
        joined.withColumns({"action": action, **preserved})
        .filter(F.isnotnull("action"))
        .drop("stored")
    )
    if not changes.isEmpty():
        _rewrite_files(table, changes, keys, changes.filter("action = 'updated'"))
    return changes.select(*keys, "action")


def replace_groups(table: Table, source: DataFrame, keys: Sequence[str]) -> None:
    """Replace all existing rows for each key in ``source``, which may have multiple rows per key.

    Groups that are identical in the source and the table are skipped.
    """
    if table.is_blank():
        table.replace(source)
        return
    source = materialize(source.select(*table.spec.columns))
    existing = materialize(
        Footprint.of(source, keys, table.spec.partition_by).matches(
            _read_with_file_paths(table)
        )
    )
    matched = Lookup.of(existing.select(*keys), keys).join(source, "left_semi")
    signed = matched.withColumn("_sign", F.lit(1)).unionByName(
        existing.drop(FILE_COLUMN).withColumn("_sign", F.lit(-1))
    )
    row_comparison = signed.groupBy(*source.columns).agg(
        (F.sum("_sign") == 0).alias("_equal")
    )
    group_comparison = row_comparison.groupBy(*keys).agg(
        F.bool_and("_equal").alias("_equal")
    )
    unchanged_keys = Lookup.of(
        materialize(group_comparison.filter("_equal").select(*keys)), keys
    )
    new_rows, stale_rows = (
        unchanged_keys.join(side, "left_anti") for side in (source, existing)
    )
    if not new_rows.isEmpty():
        _rewrite_files(
            table, new_rows, keys, materialize(stale_rows.select(*keys, FILE_COLUMN))
        )
