"""Shared SparkSession and test data fixtures."""

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.shops import edge_case_tables, write_shop
from tillbook.session import build_session

pytest.register_assert_rewrite("tests.comparing")

# With thousands of tiny queries, fast startup and fewer files matter more than peak throughput.
_FAST_STARTUP_CONFIG = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.driver.memory": "6g",
    "spark.shuffle.sort.bypassMergeThreshold": "1",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            **_FAST_STARTUP_CONFIG,
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "8",
            # Results must not depend on the session time zone, so test with an unusual one.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def frame(spark: SparkSession) -> Callable[[str, Iterable[tuple]], DataFrame]:
    """Return a factory that builds a DataFrame from a DDL schema and row tuples."""

    def create_df(schema: str, rows: Iterable[tuple]) -> DataFrame:
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
        return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))

    return create_df


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a setter for Spark config values and restore the originals after the test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def like_a_cluster(configure: Callable[[str, str], None]) -> None:
    """Disable partition coalescing and auto-broadcast so small inputs run like large ones."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


def _test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def shop() -> str:
    """Return the path to the sample shop dataset with 8,000 stored orders."""
    return _test_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_shop() -> str:
    """Return the path to the sample shop dataset with 80,000 stored orders."""
    return _test_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small edge-case shop dataset with ties, extreme values and malformed feed rows."""
    return write_shop(tmp_path_factory.mktemp("awkward"), **edge_case_tables())


@pytest.fixture(params=["awkward_shop", "shop"])
def shop_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the edge-case and sample shop datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def make_shop(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a factory that writes a shop dataset from rows; see :func:`tests.shops.write_shop`."""
    return lambda **tables: write_shop(tmp_path_factory.mktemp("shop"), **tables)
