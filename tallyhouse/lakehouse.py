"""Table access for jobs: read a table from the warehouse if it is stored, otherwise derive it."""

from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.curate import gold, silver
from tallyhouse.errors import JobFailedError
from tallyhouse.functions.names import with_clean_names, with_display_names
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import AliasLookup
from tallyhouse.schemas import (
    BRONZE_AFFIDAVITS,
    BRONZE_CENSUS,
    BRONZE_RESULTS,
    GOLD_CANDIDATES,
    GOLD_STATES,
    LANDED_FILES,
    SEAT_KEY,
    SILVER,
    SILVER_AFFIDAVITS,
    SILVER_CENSUS,
    SILVER_RESULTS,
    TableSpec,
)
from tallyhouse.session import materialize, new_scratch_path, run_concurrently
from tallyhouse.sources.inputs import Inputs
from tallyhouse.warehouse import Warehouse

# Maps each bronze table to the input table of historical rows loaded before the warehouse existed.
INPUT_BY_BRONZE_TABLE = {
    BRONZE_RESULTS.name: "election_results",
    BRONZE_AFFIDAVITS.name: "candidate_affidavits",
    BRONZE_CENSUS.name: "census_districts",
}
BRONZE_BY_SILVER_TABLE = {
    SILVER_RESULTS.name: BRONZE_RESULTS,
    SILVER_AFFIDAVITS.name: BRONZE_AFFIDAVITS,
    SILVER_CENSUS.name: BRONZE_CENSUS,
}


class Lakehouse:
    """Job-scoped access to a data directory and the warehouse built from it.

    The same report can run cheaply on a maintained warehouse or directly on raw inputs with no setup.
    Without ``warehouse_dir``, the job is a trial run and uses a new, empty warehouse in the shared scratch directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        warehouse_dir: str | None = None,
        is_trial: bool = False,
    ):
        self.spark = spark
        self.inputs = Inputs(spark, data_dir)
        self.warehouse = Warehouse(
            spark, warehouse_dir or new_scratch_path(spark, "warehouse")
        )
        self.is_trial = is_trial or not warehouse_dir

    def is_stored(self, spec: TableSpec) -> bool:
        return self.warehouse.table(spec).exists()

    def _stored_or(
        self, spec: TableSpec, fallback: Callable[[], DataFrame]
    ) -> DataFrame:
        return self.warehouse.read(spec) if self.is_stored(spec) else fallback()

    def require(self, *specs: TableSpec) -> None:
        """Ensure that the given silver or candidate feature tables exist in the warehouse.

        Trial runs build any missing tables. Other runs fail, since building them would bypass the validation gate.
        """
        missing = [spec for spec in specs if not self.is_stored(spec)]
        if missing and not self.is_trial:
            names = ", ".join(spec.name for spec in missing)
            raise JobFailedError(
                f"{self.warehouse.root} lacks {names}; build these tables first"
            )
        self.promote(*(spec for spec in missing if spec in SILVER))
        if GOLD_CANDIDATES in missing:
            self.rebuild_gold(GOLD_CANDIDATES)

    def for_reuse(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Materialize ``df`` to avoid recomputation, unless its source table is already stored."""
        return df if self.is_stored(spec) else materialize(df)

    # Landing and bronze

    @cached_property
    def landed_files(self) -> DataFrame:
        """The union of the landed files in the data directory and those in the warehouse."""
        if self.inputs.has("landed_files") and not self.is_stored(LANDED_FILES):
            return self.inputs.read("landed_files")
        catalog_df = self.warehouse.read(LANDED_FILES).drop("path")
        stored_df = catalog_df.filter("content IS NOT NULL")
        if not self.inputs.has("landed_files"):
            return stored_df
        input_df = self.inputs.read("landed_files")
        if (
            collision := input_df.select("file_id")
            .join(catalog_df, "file_id", "left_semi")
            .first()
        ):
            raise JobFailedError(
                f"The data folder and the warehouse both have a landed file {collision.file_id}"
            )
        return input_df.unionByName(stored_df)

    def highest_file_id(self) -> int:
        input_dfs = (
            [self.inputs.read("landed_files")]
            if self.inputs.has("landed_files")
            else []
        )
        return (
            union_all([*input_dfs, self.warehouse.read(LANDED_FILES)])
            .agg(F.max("file_id"))
            .first()[0]
            or 0
        )

    def stream(self, spec: TableSpec, files_per_batch: int | None = None) -> DataFrame:
        """Stream the landed files or a bronze table as the union of data directory inputs and warehouse appends."""
        input_df = self.inputs.stream(
            INPUT_BY_BRONZE_TABLE.get(spec.name, "landed_files"), files_per_batch
        )
        return input_df.unionByName(
            self.warehouse.table(spec).stream(files_per_batch).select(*input_df.columns)
        )

    def bronze(self, spec: TableSpec, as_stored: bool = False) -> DataFrame:
        """Read a bronze table; ``as_stored`` omits schema columns that are missing from the input files."""
        return self._stored_or(
            spec, lambda: self.inputs.read(INPUT_BY_BRONZE_TABLE[spec.name], as_stored)
        )

    def adopt_loaded_rows(self, *specs: TableSpec) -> None:
        """Seed the given bronze tables with their historical rows, skipping tables that already exist."""
        missing = [
            spec
            for spec in specs
            if not self.is_stored(spec)
            and self.inputs.has(INPUT_BY_BRONZE_TABLE[spec.name])
        ]
        run_concurrently(
            self.spark,
            *(
                partial(self.warehouse.table(spec).replace, self.bronze(spec))
                for spec in missing
            ),
        )

    def ready_to_load(self, *specs: TableSpec) -> "Lakehouse":
        """Seed the given bronze tables so the first load doesn't hide historical rows; trial runs start empty."""
        if not self.is_trial:
            self.adopt_loaded_rows(*specs)
        return self

    # Silver

    def _bronze_to_clean(
        self, spec: TableSpec, as_stored: bool = False
    ) -> tuple[DataFrame, AliasLookup]:
        """Return the bronze DataFrame and alias lookup used to build a silver table."""
        bronze_df = self.bronze(BRONZE_BY_SILVER_TABLE[spec.name], as_stored)
        return bronze_df, (
            self.inputs.states if spec is SILVER_CENSUS else self.inputs.parties
        )

    def promote(self, *specs: TableSpec) -> list[silver.PromotionReport]:
        """Rebuild the given silver tables from bronze concurrently, bypassing the validation gate."""

        def promote_table(spec: TableSpec) -> silver.PromotionReport:
            return silver.promote(
                self.warehouse, spec, *self._bronze_to_clean(spec, as_stored=True)
            )

        return run_concurrently(
            self.spark, *(partial(promote_table, spec) for spec in specs)
        )

    def _with_keys(self, spec: TableSpec) -> DataFrame:
        transform = (
            silver.keyed_results if spec is SILVER_RESULTS else silver.keyed_affidavits
        )
        return transform(*self._bronze_to_clean(spec))

    def _with_names(self, spec: TableSpec) -> DataFrame:
        return self._stored_or(spec, lambda: with_display_names(self._with_keys(spec)))

    @cached_property
    def results(self) -> DataFrame:
        return self._with_names(SILVER_RESULTS)

    @cached_property
    def affidavits(self) -> DataFrame:
        return self._with_names(SILVER_AFFIDAVITS)

    @cached_property
    def census(self) -> DataFrame:
        return self._stored_or(
            SILVER_CENSUS,
            lambda: silver.silver_census(*self._bronze_to_clean(SILVER_CENSUS)),
        )

    def over_silver(
        self, transform: Callable[..., DataFrame], *specs: TableSpec
    ) -> DataFrame:
        """Apply a transform that uses names only as grouping or join keys to silver results, affidavits or both.

        If none of the tables is stored, the transform runs on cheap name keys and only its output gets display names.
        """
        if any(map(self.is_stored, specs)):
            return transform(*map(self._with_names, specs))
        return with_display_names(transform(*map(self._with_keys, specs)))

    # Gold

    def _joined(
        self, join: Callable[..., DataFrame], **options
    ) -> Callable[[], DataFrame]:
        return partial(
            self.over_silver,
            partial(join, **options),
            SILVER_RESULTS,
            SILVER_AFFIDAVITS,
        )

    def _seat_sizes(self) -> DataFrame:
        """Count result rows per seat. The bronze fallback includes duplicates and cleans each spelling only once."""
        if self.is_stored(SILVER_RESULTS):
            return self.warehouse.read(SILVER_RESULTS).groupBy(*SEAT_KEY).count()
        raw_counts_df = (
            self.bronze(BRONZE_RESULTS)
            .groupBy(*SEAT_KEY)
            .count()
            .withColumn("candidate_name", F.lit(""))
        )
        return (
            with_clean_names(raw_counts_df, "results")
            .groupBy(*SEAT_KEY)
            .agg(F.sum("count").alias("count"))
        )

    def derive_features(self, same_state: bool = False) -> DataFrame:
        build_matches = self._joined(gold.filings, same_state=same_state, how="inner")
        join_inputs = run_concurrently(
            self.spark,
            build_matches,
            lambda: gold.key_districts_by_constituency(self.census),
        )
        return gold.candidate_features(*join_inputs, seat_sizes=self._seat_sizes)

    def derive_state_features(self, year: int | None = None) -> DataFrame:
        build_candidacies = self._joined(gold.candidacies, year=year)
        return gold.state_features(
            *run_concurrently(self.spark, build_candidacies, lambda: self.census)
        )

    def rebuild_gold(self, *specs: TableSpec) -> None:
        def rebuild_table(spec: TableSpec) -> None:
            features_df = (
                self.derive_features()
                if spec is GOLD_CANDIDATES
                else self.derive_state_features()
            )
            self.warehouse.table(spec).replace(features_df)

        run_concurrently(self.spark, *(partial(rebuild_table, spec) for spec in specs))

    @cached_property
    def features(self) -> DataFrame:
        return self._stored_or(GOLD_CANDIDATES, self.derive_features)

    @cached_property
    def state_features(self) -> DataFrame:
        return self._stored_or(GOLD_STATES, self.derive_state_features)

    @cached_property
    def outcomes(self) -> DataFrame:
        return gold.build_affidavit_outcomes(
            self.over_silver(gold.filings, SILVER_RESULTS, SILVER_AFFIDAVITS)
        )
