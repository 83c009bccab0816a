import os

import pytest

from genoframe.operators import (
    carriers,
    groups,
    intervals,
    linkage,
    ordination,
    similarity,
)
from genoframe.session import build_session
from tests.support.awkward_tables import generate_edge_case_tables
from tests.support.rows import write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "3",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("genoframe-tests", "local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def delivered(samples_dir):
    """Path to a small sample dataset containing all tables."""
    return f"{samples_dir}/sf0.01"


@pytest.fixture(scope="session")
def delivered_large(samples_dir):
    """Path to a dataset with enough biobank samples to measure accuracy."""
    return f"{samples_dir}/sf0.1"


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Synthetic edge-case tables with nulls, duplicates, skewed keys and boundary ranges."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """A dataset in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["delivered", "awkward"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def tables_of(tmp_path_factory):
    """Return a factory that writes the given tables to a new directory, leaving the rest empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("tables"), **tables)


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of one test."""
    original_conf = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def sorted_for_copies(monkeypatch):
    """Record the row count of every DataFrame that is sorted for deduplication."""
    row_counts, original_at_most = [], groups._at_most

    def spy_at_most(df, *args):
        row_counts.append(df.count())
        return original_at_most(df, *args)

    monkeypatch.setattr(groups, "_at_most", spy_at_most)
    return row_counts


@pytest.fixture
def as_if_large(monkeypatch, configure):
    """Lower every size threshold so that small tables exercise the large-scale code paths."""
    monkeypatch.setattr(groups, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(groups, "CATALOG_ROWS", 1)
    monkeypatch.setattr(groups, "FAN_OUT", 3)
    monkeypatch.setattr(carriers, "BLOCK_SIZE", 7)
    monkeypatch.setattr(similarity, "RARE_SHARE", 0.5)
    monkeypatch.setattr(ordination, "MAX_DENSE_SAMPLES", 0)
    monkeypatch.setattr(linkage, "CHUNK_RECORDS", 4)
    monkeypatch.setattr(intervals, "JOIN_PIECES", 500)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "11",
        }
    )
