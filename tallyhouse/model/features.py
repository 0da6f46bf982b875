"""Model features: thirteen imputed and standardised numeric columns, then one-hot encoded party and education."""

import math
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml import Transformer
from pyspark.ml.feature import CountVectorizerModel, SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyhouse.functions.columns import alias_columns
from tallyhouse.functions.numbers import nan_to_null
from tallyhouse.operators.distributions import describe, value_counts
from tallyhouse.operators.frames import collect_at_most, create_local_df
from tallyhouse.schemas import GOLD_IDS, PROFILE_FIELDS
from tallyhouse.session import run_concurrently

CATEGORICAL_INPUTS = ["party", "education"]
NUMERIC_INPUTS = [name for name in PROFILE_FIELDS if name not in CATEGORICAL_INPUTS]
MAX_CATEGORIES = 100_000

# Preprocessing is saved with the model as a SQL statement, so these expressions are SQL strings.
_CATEGORY_SQL = {
    column: f"'{column}_' || coalesce({column}, 'Unknown')"
    for column in CATEGORICAL_INPUTS
}
_CATEGORIES_SQL = f"array({', '.join(_CATEGORY_SQL.values())})"


@dataclass(frozen=True)
class Scale:
    """Parameters for median imputation and standardisation of one numeric column.

    ``quantiles``, if requested, are evenly spaced quantiles of the imputed column, from minimum to maximum.
    """

    column: str
    median: float
    mean: float
    deviation: float
    quantiles: tuple[float, ...] = ()

    @classmethod
    def after_filling(cls, stats: Row, n_rows: int) -> "Scale":
        """Derive the post-imputation scale of a column of ``n_rows`` values from its non-null summary statistics."""
        if stats.min == stats.max:
            return cls(stats.series, stats.p50, stats.p50, 0.0)
        null_fraction = 1 - stats.n / n_rows
        offset = stats.p50 - stats.mean
        sum_of_squares = (
            stats.std**2 * (stats.n - 1) + stats.n * null_fraction * offset**2
        )
        return cls(
            stats.series,
            stats.p50,
            stats.mean + null_fraction * offset,
            math.sqrt(sum_of_squares / n_rows),
        )

    def sql(self) -> str:
        if not self.deviation:
            return "0D"
        imputed = f"coalesce(nanvl(double({self.column}), NULL), {self.median!r}D)"
        return f"({imputed} - {self.mean!r}D) / {self.deviation!r}D"

    def thresholds(self) -> list[float]:
        """Return the scaled quantiles as upper bounds for every bin except the last."""
        scaled = {
            (value - self.mean) / self.deviation
            for value in self.quantiles
            if self.deviation
        }
        return sorted(scaled)[:-1] or [0.0]


@dataclass(frozen=True)
class ClassCounts:
    """The number of losers and winners in a dataset."""

    lost: int
    won: int

    @classmethod
    def of(cls, df: DataFrame) -> "ClassCounts":
        return cls(
            *df.agg(
                F.count_if(F.col("won") == 0), F.count_if(F.col("won") == 1)
            ).first()
        )

    @property
    def total(self) -> int:
        return self.lost + self.won

    @property
    def has_both(self) -> bool:
        return self.lost > 0 and self.won > 0

    def weight(self) -> Column:
        """Return a row weight that gives both classes the same total weight."""
        return F.try_divide(
            F.lit(self.total / 2),
            F.when(F.col("won") == 1, self.won).otherwise(self.lost),
        )


def _quantile_candidates(n_rows: int, steps: int) -> Column:
    """Build a ``describe`` aggregate of up to ``2 * steps`` values that are quantiles if nulls sort last or first."""
    boundary_conditions = [
        f"({rank}) * {steps} DIV {n_rows} > ({rank} - copies) * {steps} DIV {n_rows}"
        for rank in ("running_copies", f"running_copies + {n_rows} - total_copies")
    ]
    return F.sort_array(
        F.collect_list(
            F.when(
                F.expr(" OR ".join(boundary_conditions)),
                F.struct("running_copies", "value"),
            )
        )
    )


def _imputed_quantiles(stats: Row, n_rows: int, steps: int) -> tuple[float, ...]:
    """Return a column's exact quantiles after median imputation, which shifts only the ranks above the median."""
    ranks, values = zip((0, -math.inf), *stats.marks, (math.inf, math.inf), strict=True)

    def value_at_rank(rank: int) -> float:
        shifted, unshifted = (
            values[bisect_left(ranks, rank - n_nulls)]
            for n_nulls in (n_rows - stats.n, 0)
        )
        return min(max(stats.p50, shifted), unshifted)

    return stats.min, *(
        value_at_rank((step * n_rows + steps - 1) // steps)
        for step in range(1, steps + 1)
    )


def fit_numeric_scales(
    df: DataFrame, steps: int = 0
) -> tuple[list[Scale], ClassCounts]:
    """Return a scale, with an exact median, for each numeric feature that isn't entirely null, and the class counts.

    If ``steps`` is set, the same sort also yields quantiles that split each imputed feature into that many equal parts.
    """
    class_counts = ClassCounts.of(df)
    counts = value_counts(
        df, {name: nan_to_null(F.col(name).cast("double")) for name in NUMERIC_INPUTS}
    )
    extra_aggs = (
        {"marks": _quantile_candidates(class_counts.total, steps)} if steps else {}
    )
    summaries = sorted(
        describe(counts, **extra_aggs).collect(),
        key=lambda stats: NUMERIC_INPUTS.index(stats.series),
    )

    def build_scale(stats: Row) -> Scale:
        quantiles = (
            _imputed_quantiles(stats, class_counts.total, steps) if steps else ()
        )
        return replace(
            Scale.after_filling(stats, class_counts.total), quantiles=quantiles
        )

    return [build_scale(stats) for stats in summaries], class_counts


def build_scaled_matrix(
    features: DataFrame, scales: Sequence[Scale], class_counts: ClassCounts
) -> DataFrame:
    """Return the gold ids, label, class weight and scaled numeric features. Features without a scale are null."""
    scaled_cols = dict.fromkeys(NUMERIC_INPUTS, F.lit(None).cast("double"))
    scaled_cols |= {scale.column: F.expr(scale.sql()) for scale in scales}
    return features.select(
        *GOLD_IDS,
        "won",
        class_counts.weight().alias("class_weight"),
        *alias_columns(scaled_cols),
    )


def fit_categories(df: DataFrame) -> dict[str, int]:
    """Count rows per one-hot category, such as ``party_IND``: parties, then education, each sorted by code point."""
    counts_df = (
        df.select(F.explode(F.expr(_CATEGORIES_SQL)).alias("name"))
        .groupBy("name")
        .count()
    )
    counts = dict(
        collect_at_most(counts_df, MAX_CATEGORIES, "parties and education levels")
    )
    sorted_names = sorted(
        counts,
        key=lambda name: (CATEGORICAL_INPUTS.index(name.partition("_")[0]), name),
    )
    return {name: counts[name] for name in sorted_names}


def build_encoding_stages(
    scales: Sequence[Scale], categories: list[str]
) -> list[Transformer]:
    """Build the stages that turn the fifteen raw columns into the ``encoded`` vector. Unseen categories set no slot."""
    scaled = {f"scaled_{scale.column}": scale.sql() for scale in scales}
    columns = "".join(f"{sql} AS {name}, " for name, sql in scaled.items())
    return [
        SQLTransformer(
            statement=f"SELECT *, {columns}{_CATEGORIES_SQL} AS categories FROM __THIS__"
        ),
        CountVectorizerModel.from_vocabulary(
            categories, "categories", "one_hot", binary=True
        ),
        VectorAssembler(inputCols=[*scaled, "one_hot"], outputCol="encoded"),
    ]


def slot_names(stages: Sequence[Transformer]) -> list[str]:
    """Return the feature name for each slot of the vector built by the encoding stages."""
    _, one_hot, assembler = stages
    return [
        name.removeprefix("scaled_") for name in assembler.getInputCols()[:-1]
    ] + one_hot.vocabulary


def category_slots(features: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the vector indices of each request's party and education, using an encoding fitted on ``features``."""
    spark = features.sparkSession
    non_null_counts, categories = run_concurrently(
        spark,
        features.agg(*map(F.count, NUMERIC_INPUTS)).first,
        lambda: fit_categories(features),
    )
    n_numeric_slots = sum(count > 0 for count in non_null_counts)
    slots = list(enumerate(categories, start=n_numeric_slots))
    for column, category in _CATEGORY_SQL.items():
        # Safe to broadcast: the lookup table has at most MAX_CATEGORIES rows.
        slot_lookup = F.broadcast(
            create_local_df(
                spark, slots, {f"{column}_slot": "int", "category": "string"}
            )
        )
        requests = requests.withColumn("category", F.expr(category)).join(
            slot_lookup, "category", "left"
        )
    width = F.lit(n_numeric_slots + len(slots)).alias("width")
    return requests.select(
        "profile_id", *CATEGORICAL_INPUTS, "party_slot", "education_slot", width
    )
