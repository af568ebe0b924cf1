from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from factmill.operators.sizing import BROADCAST_LIMIT_SETTING
from factmill.session import build_session
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "2",
        "spark.driver.memory": "6g",
        # The tests run thousands of tiny plans, so compiling them costs more than running them.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # Likewise, allocating huge pages costs more than it saves for such short tasks.
        "spark.executorEnv.NUMPY_MADVISE_HUGEPAGE": "0",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def cramped_spark(spark) -> SparkSession:
    """Return a session with tiny broadcast and Arrow batch limits to simulate very large input."""
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "4000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01", 4
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Return a data directory in which only the static reference tables have rows."""
    reference_tables = [
        "saved_searches",
        "variable_specs",
        "variable_queries",
        "label_vocab",
        "benchmark",
    ]
    tables = {name: EDGE_CASE_TABLES[name] for name in reference_tables}
    return write_tables(tmp_path_factory.mktemp("empty"), tables)
