"""Shared fixtures. ``TEST_DATA_DIR`` points to the folder of sample tables for each scale factor."""

import os
import uuid

import pytest

from reeltone.session import build_session
from reeltone.solver import progress
from reeltone.sources.tables import Tables
from tests import awkward_tables, brute_force


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # A large UTC offset exposes any date arithmetic that depends on the session time zone.
    options = {
        "spark.driver.memory": "6g",
        "spark.sql.crossJoin.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.ui.showConsoleProgress": "false",
    }
    # Use four cores and retry each failed task once.
    # Start Spark in an empty folder so that, as on a cluster, tasks cannot import this package.
    with pytest.MonkeyPatch.context() as patch:
        patch.chdir(tmp_path_factory.mktemp("spark"))
        session = build_session("reeltone-tests", "local[4,2]", **options)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def own_snapshots(monkeypatch):
    """Isolate solver snapshots so a test cannot resume an unfinished fit from another test or an earlier run."""
    monkeypatch.setattr(progress, "SNAPSHOTS_FOLDER", f"fits-{uuid.uuid4().hex}")


@pytest.fixture(scope="session")
def sample_dir():
    """Path to the sample tables, with about a thousand training reviews."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Path to the edge-case tables, with a few dozen synthetic rows each."""
    return awkward_tables.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session", params=["awkward_dir", "sample_dir"])
def data_dir(request):
    """Parametrize a test over the edge-case and sample datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def corpus(data_dir):
    """In-memory copy of the ``data_dir`` tables, with reference text cleaners."""
    return brute_force.Corpus(data_dir)


@pytest.fixture(scope="session")
def tables(spark, awkward_dir):
    """Spark reader for the edge-case tables."""
    return Tables(spark, awkward_dir)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small test data stays in multiple shuffle partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
