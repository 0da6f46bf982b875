"""Shared fixtures for the Spark session and test data directories."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.cli import get_all_jobs
from tallyhouse.operators import joins
from tallyhouse.session import CHECKPOINT_DIR_KEY, build_session
from tallyhouse.warehouse import Warehouse
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import read_input, to_records, get_sample_folder, write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "4g",
        # The tests run many plans on small inputs, where the optimizing JIT compiler doesn't pay off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        # Keep even tiny tables in multiple partitions to expose bugs at partition boundaries.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory) -> str:
    """Return a directory containing the smallest sample tables plus edge-case rows."""
    sample_dir = get_sample_folder("sf0.001")
    tables = {
        name: read_input(sample_dir, name) + rows
        for name, rows in EDGE_CASE_ROWS.items()
    }
    return write_inputs(tmp_path_factory.mktemp("data"), **tables)


@pytest.fixture(scope="session")
def empty_data_dir(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def started_jobs():
    with ThreadPoolExecutor(4) as pool:
        yield pool, {}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def job_rows(request, spark, started_jobs):
    """Return a function mapping a data directory to a job's output rows, for tests parametrized by job ``name``.

    A job uses about one core on inputs this small, so the first case submits the jobs for all selected cases.
    """
    pool, futures = started_jobs
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is request.function
    ]

    def run_job(name: str, input_dir: str) -> list[dict]:
        return to_records(get_all_jobs()[name](spark, input_dir))

    def get_job_rows(input_dir: str) -> list[dict]:
        for name in job_names:
            if (name, input_dir) not in futures:
                futures[name, input_dir] = pool.submit(run_job, name, input_dir)
        return futures[request.node.callspec.params["name"], input_dir].result()

    return get_job_rows


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def salted(monkeypatch):
    """Make joins treat every table as too large to broadcast and keys with more than ten rows as skewed."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_LANE", 10)


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so shuffles use all their partitions regardless of input size."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    yield
    spark.conf.unset(conf_key)
