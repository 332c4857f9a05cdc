import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests import odd_tables
from tripflow.lake import Lake
from tripflow.session import build_session
from tripflow.settings import Settings
from tripflow.sinks.store import Store


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    tmp_dir = tmp_path_factory.mktemp("spark")
    options = {
        "spark.master": "local[*]",
        "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "8",
        # Catch session time zone dependencies: this is neither UTC nor the trips' zone and has a 30-minute DST shift.
        "spark.sql.session.timeZone": "Australia/Lord_Howe",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": (
            f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Dderby.system.home={tmp_dir}"
        ),
    }
    session = build_session("tests", options)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, Settings(lake_root=str(tmp_path / "the lake")))


@pytest.fixture
def store(lake) -> Store:
    return lake.store("tables")


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> dict[str, str]:
    """Return input directories by dataset: sample data at two scale factors, handwritten edge cases, and empty tables."""
    data_dir = os.environ["TEST_DATA_DIR"]
    return {
        "sample": f"{data_dir}/sf0.01",
        "large": f"{data_dir}/sf0.1",
        "odd": odd_tables.write(
            tmp_path_factory.mktemp("odd"), odd_tables.generate_tables()
        ),
        "empty": odd_tables.write(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, str], None]]:
    """Set Spark options for one test. They are unset on teardown, so use only for options left at their defaults."""
    overridden_keys = []

    def set_option(key: str, value: str) -> None:
        overridden_keys.append(key)
        spark.conf.set(key, value)

    yield set_option
    for key in overridden_keys:
        spark.conf.unset(key)
