"""Shared fixtures for the Spark session and test data directories."""

import os
from functools import partial

import pytest

from straintrace.execution import local_table
from straintrace.queries import inputs
from straintrace.session import create_local_session
from tests import awkward_tables, planted_signal


@pytest.fixture(scope="session")
def spark():
    session = create_local_session(cores=8, memory="6g")
    # Fail any test whose plan contains an implicit cartesian product.
    session.conf.set("spark.sql.crossJoin.enabled", False)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from `(rows, schema)`."""
    return partial(local_table, spark)


def get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small_dir():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return awkward_tables.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def planted(tmp_path_factory):
    """Write synthetic input text files in which known k-mers predict a sample's origin."""
    return planted_signal.write(tmp_path_factory.mktemp("planted"))


@pytest.fixture
def outputs(tmp_path, monkeypatch):
    """Redirect each query output to `tmp_path / name` and return `tmp_path`."""
    monkeypatch.setattr(inputs, "output_dir", lambda spark, name: str(tmp_path / name))
    return tmp_path


@pytest.fixture(params=["small", "large"])
def any_size(request, monkeypatch):
    """Run a test twice: with default thresholds, and with low ones that force the large-data code paths."""
    if request.param == "large":
        thresholds = {
            "operators.joins.BROADCAST_BYTES": 0,
            "operators.joins.PROBE_FRACTION": 1.0,
            "operators.joins.ROWS_PER_SALT": 10,
            "operators.ranking.WINDOW_ROWS": 2,
            "operators.tiles.BLOCK_ROWS": 8,
            "operators.sampling.DRAWS_PER_KEY": 2,
            "operators.correlation.BLOCK_KMERS": 16,
            "operators.correlation.CELLS_PER_TASK": 300,
            "operators.correlation.PAIRS_PER_TASK": 20,
            "operators.correlation_sketch.BUCKET_KMERS": 16,
            "operators.sequence_search.WINDOW_BASES": 1,
            "sources.lines.BLOCK_LINES": 2,
            "operators.neighbours.CELL_ROWS": 8,
        }
        for name, value in thresholds.items():
            monkeypatch.setattr(f"straintrace.{name}", value)
