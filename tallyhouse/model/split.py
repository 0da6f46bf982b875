"""Deterministic, stratified train/test split of the gold table.

Each row gets a seeded hash of its ids (the ``lot`` column), and the lowest hashes in each class form the test set.
The split is therefore independent of partitioning and needs no global sort: only the cutoff key is located,
by counting hashes in progressively narrower ranges.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import make_struct
from tallyhouse.schemas import GOLD_IDS
from tallyhouse.session import run_concurrently

SEED = 42
TEST_PCT = 20
# Each counting pass extends the prefix of the 64-bit hash by this many bits, until few enough rows remain.
BITS_PER_PASS = 12
FEW_DRAWS = 10_000


def _count_draws_by_range(draws: DataFrame, shift_bits: int) -> list[tuple[int, int]]:
    return sorted(draws.groupBy(F.shiftright("lot", shift_bits)).count().collect())


def _find_test_cutoff(draws: DataFrame, test_pct: int) -> Column:
    """Return the highest sort key in the lowest ``test_pct`` percent of a class, or null if that selects no rows."""
    shift_bits = 64 - BITS_PER_PASS
    bucket_counts = _count_draws_by_range(draws, shift_bits)
    cutoff_rank = (sum(count for _, count in bucket_counts) * test_pct + 50) // 100
    if cutoff_rank == 0:
        return F.lit(None)
    while True:
        for hash_prefix, count in bucket_counts:
            if cutoff_rank <= count:
                draws = draws.filter(F.shiftright("lot", shift_bits) == hash_prefix)
                break
            cutoff_rank -= count
        if cutoff_rank <= FEW_DRAWS or shift_bits < BITS_PER_PASS:
            cutoff_row = draws.orderBy(*draws.columns).offset(cutoff_rank - 1).first()
            return make_struct(**cutoff_row.asDict()).cast(draws.schema.simpleString())
        shift_bits -= BITS_PER_PASS
        bucket_counts = _count_draws_by_range(draws, shift_bits)


def with_split(
    features: DataFrame, test_pct: int = TEST_PCT, seed: int = SEED
) -> DataFrame:
    """Add a ``split`` column: "test" for ``test_pct`` percent of each class (to the nearest row), otherwise "train".

    ``features`` is scanned several times.
    """
    sort_key = F.struct(F.xxhash64(F.lit(seed), *GOLD_IDS).alias("lot"), *GOLD_IDS)
    keys_by_class = [
        features.filter(F.col("won") == won)
        .select(sort_key.alias("draw"))
        .select("draw.*")
        for won in (0, 1)
    ]
    lost_cutoff, won_cutoff = run_concurrently(
        features.sparkSession,
        *(partial(_find_test_cutoff, keys_df, test_pct) for keys_df in keys_by_class),
    )
    is_test = sort_key <= F.when(F.col("won") == 1, won_cutoff).otherwise(lost_cutoff)
    return features.withColumn("split", F.when(is_test, "test").otherwise("train"))
