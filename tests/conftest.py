"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

import labledger
from labledger import Reconciliation, Store
from labledger.session import build_session, temporary_settings
from labledger.sources.dump import scan_order_dump
from labledger.sources.lookups import read_cancellations, scan_lookup, normalize_lookup
from labledger.storage.scratch import materialize
from tests import worked_example
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.helpers import LARGE_SCALE_SETTINGS


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        # On tiny tables the optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # Disable artifact isolation so that sessions share compiled code.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.executorEnv.PYTHONPATH": str(Path(labledger.__file__).parents[1]),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("labledger-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    write_tables(folder, generate_edge_case_tables(seed=1))
    return folder


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    write_tables(folder, {})
    return folder


@pytest.fixture(scope="session")
def example_files(tmp_path_factory):
    return worked_example.write_input_files(tmp_path_factory.mktemp("example"))


@pytest.fixture(scope="session")
def example(spark, example_files):
    """Build a reconciliation from the worked example's CSV files."""
    dump_df = scan_order_dump(spark, example_files["dump"])
    lookup_dfs = [
        materialize(
            normalize_lookup(scan_lookup(spark, example_files[f"{kind}s"]), kind), kind
        )
        for kind in ("creator", "physician")
    ]
    cancelled_df = read_cancellations(spark, example_files["cancelled"])
    input_dfs = materialize(dump_df, "dump"), *lookup_dfs
    return Reconciliation(*input_dfs, worked_example.PERIOD, cancelled=cancelled_df)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def at_scale(spark):
    """Force small tables to use the query plans chosen for very large ones."""
    with temporary_settings(spark, LARGE_SCALE_SETTINGS):
        yield
