"""Shared fixtures for the Spark session and test data directories."""

import itertools
import os
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from curbside import settings as limits
from curbside.sources import files
from tests import samples
from tests.comparing import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a time zone with DST to expose any dependence on the session time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def at_scale(spark):
    """Lower the size thresholds so small inputs exercise the code paths for large, skewed data."""
    overrides = {
        limits.ROWS_PER_TASK: 20,
        limits.BROADCAST_BYTES: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, overrides):
        yield


@pytest.fixture(params=["small", "at_scale"])
def any_scale(request):
    """Run a test with both the default and the lowered size thresholds."""
    if request.param == "at_scale":
        request.getfixturevalue("at_scale")


@pytest.fixture(scope="session")
def data_dir():
    """Return a data directory with about 15,000 trips."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Create a small data directory of edge cases: nulls, NaNs, ties, duplicates and unusual strings."""
    return samples.write_tables(
        tmp_path_factory.mktemp("odd"), samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Create a data directory of empty tables."""
    return samples.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def stop_at_commit(monkeypatch):
    """``with stop_at_commit(n)`` injects a failure between writing and committing the n-th table update."""

    @contextmanager
    def inject_commit_failure(commit_number: int):
        original_publish = files.publish_text
        commit_counter = itertools.count(1)

        def publish_or_fail(*args):
            if next(commit_counter) == commit_number:
                raise RuntimeError("stopped by the test")
            original_publish(*args)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(files, "publish_text", publish_or_fail)
            yield

    return inject_commit_failure
