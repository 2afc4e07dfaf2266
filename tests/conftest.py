"""Shared pytest fixtures, including the Spark session and test data directories."""

import os
from contextlib import contextmanager
from functools import partial
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import SparkSession

from tests import odd_tables
from wingledger.plans.warehouse import Warehouse

# Each Hypothesis example runs a Spark job, so use a few examples with many rows each.
settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        # The suite runs thousands of jobs that are too short to benefit from the JVM's optimising JIT compiler.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        # Use a large UTC offset to verify that results do not depend on the session time zone.
        .config("spark.sql.session.timeZone", "Australia/Sydney")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def supplied() -> Path:
    """Return the root directory of the supplied datasets, read from ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def datasets(supplied, tmp_path_factory) -> dict[str, str]:
    """Map names to directories for the supplied datasets, an edge-case dataset and an empty dataset."""
    return {
        **{name: str(supplied / name) for name in ("sf0.001", "sf0.01", "sf0.1")},
        "odd": odd_tables.write(tmp_path_factory.mktemp("odd"), odd_tables.build()),
        "empty": odd_tables.write(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def setting(spark, request):
    """Return a function that overrides a Spark config value for the duration of one test."""

    def override_conf(name: str, value: str) -> None:
        request.addfinalizer(partial(spark.conf.set, name, spark.conf.get(name)))
        spark.conf.set(name, value)

    return override_conf


@pytest.fixture
def no_broadcast(setting):
    """Disable automatic broadcast joins so that joins shuffle, as they do on large tables."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def failing(monkeypatch):
    """Provide a context manager that simulates a job failure after a table is written but before it is published."""

    def raise_job_failure(*args, **kwargs):
        raise RuntimeError("the job died")

    @contextmanager
    def fail_on_publish(table):
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="the job died"
        ):
            patch.setattr(table, "publish", raise_job_failure)
            yield

    return fail_on_publish
