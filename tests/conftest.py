import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from tests.support.odd_tables import make_edge_case_tables, write_tables
from tests.support.plain import ReferenceSql
from therapyflow import Warehouse
from therapyflow.operators.skew import BROADCAST_BYTES_CONF, SINGLE_TASK_BYTES_CONF
from therapyflow.session import start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = start_session("therapyflow-tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that sets a Spark config option for the duration of the test."""
    with ExitStack() as cleanup:

        def set_conf(key: str, value: str) -> None:
            cleanup.callback(spark.conf.unset, key)
            spark.conf.set(key, value)

        yield set_conf


@pytest.fixture
def as_if_large(configure):
    """Treat every input as too large to broadcast or to process in a single task."""
    for key in (
        BROADCAST_BYTES_CONF,
        SINGLE_TASK_BYTES_CONF,
        "spark.sql.autoBroadcastJoinThreshold",
    ):
        configure(key, "-1")


@pytest.fixture
def explain(capsys):
    def get_physical_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def expected(data_dir):
    return ReferenceSql(data_dir)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="session")
def odd_expected(odd_dir):
    return ReferenceSql(odd_dir)
