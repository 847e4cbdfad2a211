import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from logsmelt.config import LakeConfig
from logsmelt.lake import Lake
from logsmelt.session import build_session

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        {
            # Allow two attempts per task so tests can inject a task failure.
            "spark.master": "local[4, 2]",
            "spark.driver.memory": "4g",
            # On tables this small, the JVM's optimising compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            # Use a large, fractional UTC offset with DST: results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the sample extracts sf0.001, sf0.01 and sf0.1."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    """Create a fresh lake without registering its tables in the catalog, since all tests share the catalog."""
    lake = Lake(spark, LakeConfig(root=str(tmp_path / "lake"), catalog_schema=""))
    lake.set_up()
    return lake


@pytest.fixture
def set_conf(spark) -> Iterator[Callable[[str, object], None]]:
    """Override session config for the duration of a test."""
    original_conf = {}

    def override_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, set_conf) -> None:
    """Run a test twice: with the default config, and with auto-broadcast and partition coalescing disabled."""
    if request.param == "shuffle":
        set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
        set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
