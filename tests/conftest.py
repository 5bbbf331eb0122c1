from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from farelane.sources.inputs import Inputs
from farelane.sources.jdbc import Database
from tests.support.awkward import write_edge_case_tables
from tests.support.frames import connect_duckdb


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A session in a time zone where DST skips midnight, to expose any dependence on the session time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Havana")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_tables():
    """The folder that holds the sample tables at scales sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(sample_tables, tmp_path_factory):
    """The smallest sample tables, with edge-case rows and files added."""
    return str(
        write_edge_case_tables(
            sample_tables / "sf0.001", tmp_path_factory.mktemp("tables")
        )
    )


@pytest.fixture(scope="session")
def inputs(spark, data_dir):
    return Inputs.from_folder(spark, data_dir)


@pytest.fixture(scope="session")
def duck(data_dir):
    return connect_duckdb(data_dir)


@pytest.fixture
def configure(spark, request):
    """A function that sets a session config for the duration of the test."""

    def set_conf(key, value):
        spark.conf.set(key, value)
        request.addfinalizer(lambda: spark.conf.unset(key))

    return set_conf


@pytest.fixture
def database(spark, tmp_path):
    """An empty in-memory Derby database embedded in the session's JVM; no server is started."""
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return Database(f"jdbc:derby:memory:{tmp_path.name};create=true")
