"""Selective joins and deduplication that use Bloom filters to shuffle only candidate rows.

A key set too large to broadcast still fits in a broadcastable Bloom filter, which has no false negatives.
Candidate rows are then compared on their actual keys, so results are exact regardless of the false positive rate.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import all_of, alias_columns
from tallyhouse.operators import joins
from tallyhouse.operators.joins import join_null_safe, total_bytes
from tallyhouse.session import materialize

KEYS_PER_BLOCK = 32
# At 80 bytes per block, this keeps the filter within the broadcast threshold.
MAX_BLOCKS = 400_000
# Up to this row count, a full shuffle is faster than prefiltering.
FEW_ROWS = 250_000

_WORDS = [f"_word_{index}" for index in range(8)]


def _with_block(rows: DataFrame, key_types: dict[str, str], size: int) -> DataFrame:
    hashed = rows.withColumn(
        "_hash",
        F.xxhash64(*(F.col(key).try_cast(dtype) for key, dtype in key_types.items())),
    )
    return hashed.withColumn("_block", F.pmod(F.xxhash64("_hash"), F.lit(size)))


def _bit_masks() -> dict[str, Column]:
    """Return the mask for the bit that a key sets in each word of its block."""
    return {
        word: F.expr(f"shiftleft(1L, int(shiftright(_hash, {6 * i}) & 63))")
        for i, word in enumerate(_WORDS)
    }


@dataclass(frozen=True)
class Sieve:
    """A Bloom filter stored as a DataFrame of up to ``size`` blocks. Key matching is null-safe."""

    blocks: DataFrame
    key_types: dict[str, str]
    size: int

    @classmethod
    def of(cls, keys: DataFrame, count: int) -> "Sieve":
        key_types = dict(keys.dtypes)
        size = min(count // KEYS_PER_BLOCK + 1, MAX_BLOCKS)
        # Shuffling the hashes moves less data than shuffling each task's partially aggregated blocks.
        hashes = (
            _with_block(keys, key_types, size)
            .select("_block", "_hash")
            .repartition("_block")
        )
        words = {word: F.bit_or(mask) for word, mask in _bit_masks().items()}
        return cls(
            materialize(hashes.groupBy("_block").agg(*alias_columns(words))),
            key_types,
            size,
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches."""
        probed = _with_block(rows, self.key_types, self.size).join(
            F.broadcast(self.blocks), "_block", "left"
        )
        may_match = all_of(
            F.zeroifnull(word).bitwiseAND(mask) != 0
            for word, mask in _bit_masks().items()
        )
        return probed.filter(may_match).selectExpr(*rows.columns), probed.filter(
            ~may_match
        ).selectExpr(*rows.columns)


@dataclass(frozen=True)
class Lookup:
    """The small side of a join: broadcast if it fits, otherwise used to Bloom-filter the much larger side."""

    rows: DataFrame
    keys: Sequence[str]
    count: int
    sieve: Sieve | None

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], stats: tuple[int, int] | None = None
    ) -> "Lookup":
        """Build a lookup, scanning ``rows`` several times. ``stats`` is the row count and byte size, if known."""
        count, size = stats or rows.agg(F.count("*"), total_bytes(rows)).first()
        return cls(
            rows,
            keys,
            count,
            (
                Sieve.of(rows.select(*keys), count)
                if size > joins.MAX_BROADCAST_BYTES
                else None
            ),
        )

    def join(self, table: DataFrame, how: str) -> DataFrame:
        """Join ``table`` to this lookup (``left``, ``left_semi`` or ``left_anti``). May scan ``table`` twice."""
        if self.sieve is None:
            return join_null_safe(table, F.broadcast(self.rows), self.keys, how)
        candidates, unmatched = self.sieve.split(table)
        joined = join_null_safe(candidates, self.rows.hint("merge"), self.keys, how)
        return (
            joined
            if how == "left_semi"
            else joined.unionByName(unmatched, allowMissingColumns=True)
        )


def among_repeats(
    keep: Callable, rows: DataFrame, keys: Sequence[str], id_column: str
) -> DataFrame:
    """Deduplicate mostly unique keys, using ``keep`` to choose one row per key. Scans ``rows`` several times.

    Duplicates are detected by shuffling key hashes, and only the possible duplicates are shuffled in full.
    """
    if rows.count() <= FEW_ROWS:
        return keep(rows, keys, id_column)
    hashed = rows.withColumn("_key", F.xxhash64(*keys))
    duplicate_hashes = materialize(
        hashed.groupBy("_key").count().filter("count > 1").select("_key")
    )
    if not (count := duplicate_hashes.count()):
        return rows
    candidates, unique_rows = (
        part.drop("_key") for part in Sieve.of(duplicate_hashes, count).split(hashed)
    )
    return keep(candidates, keys, id_column).unionByName(unique_rows)
