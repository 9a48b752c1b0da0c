import os
import uuid
from pathlib import Path

import pytest

from tests.awkward_data import write_edge_case_datasets
from tilth.session import build_session
from tilth.sources.tables import JdbcTable, ParquetTable
from tilth.streaming.runner import Run


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Spark session in a non-UTC time zone, since results must not depend on the time zone."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    jvm_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    session = build_session(
        "tilth-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"{jvm_options} -Dderby.system.home={tmp_dir}",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def large_scale(spark):
    """Session with auto-broadcast joins and partition coalescing disabled to mimic large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_datasets(tmp_dir)
    return str(tmp_dir)


@pytest.fixture(scope="session", params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["parquet", "jdbc"])
def table(request, tmp_path):
    """Parquet or JDBC table; the JDBC variant uses in-memory Derby embedded in the test JVM."""
    if request.param == "parquet":
        return ParquetTable(f"{tmp_path}/table")
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    return JdbcTable(url, connections=3, column_names={"inserted_at": "timestamp"})


@pytest.fixture
def run(tmp_path):
    return Run(f"{tmp_path}/progress")
