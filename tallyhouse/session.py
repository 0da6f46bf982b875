"""Spark session setup, checkpointing, and concurrent execution of independent jobs."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.files import escape_glob

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The jobs share most of their generated code, so a larger cache avoids recompiling it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Spark's defaults (a 4 MB file open cost and one listing task per directory) suit a small number of large files.
SMALL_FILE_OPEN_COST = "256k"
LISTING_TASKS_PER_CORE = 4

_checkpoint_dir_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a session with adaptive skew join handling; ``master`` defaults to the spark-submit setting."""
    builder = SparkSession.builder.appName("tallyhouse").config(
        map=DEFAULT_SPARK_CONF | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``), which must be accessible to all executors.

    Only local sessions may leave it unset; they fall back to a temporary directory that is deleted on exit.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        active_dir = sc.getCheckpointDir()
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or active_dir
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise ValueError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
                )
            checkpoint_dir = _create_temp_dir()
        if not active_dir:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def _create_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="tallyhouse-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage so that it survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame, prefix: str = "rows") -> DataFrame:
    """Like ``materialize``, but write Parquet, which is smaller and gives the optimizer the actual data size."""
    path = new_scratch_path(rows.sparkSession, prefix)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


def read_many_files(
    spark: SparkSession, read_fn: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Materialize the output of ``read_fn`` with many small files per task, leaving ``spark``'s config unchanged."""
    session = spark.newSession()
    listing_tasks = LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    overrides = {
        "spark.sql.files.openCostInBytes": SMALL_FILE_OPEN_COST,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(listing_tasks),
    }
    for name, value in (
        spark.conf.getAll | overrides
    ).items() - session.conf.getAll.items():
        try:
            session.conf.set(name, value)
        except AnalysisException as error:
            # A later builder can leave application-level configs in a session; they can't be set on another session.
            if error.getCondition() != "CANNOT_MODIFY_CONFIG":
                raise
    rows = read_fn(session)
    path = new_scratch_path(spark, "files")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(escape_glob(path))


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent jobs concurrently and return their results; all jobs finish before any error is raised."""
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
