"""Shared fixtures for the Spark session and test data directories."""

import itertools
import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from plumehouse.session import build_session
from plumehouse.sources.dataset import Dataset
from tests.builders import write_dataset
from tests.odd_network import write_edge_case_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local Spark session in a time zone with DST. Results must not depend on the time zone."""
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        # On small tables the JVM's optimizing JIT compiler takes more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
    }
    session = build_session(os.cpu_count(), spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the sample dataset of about 140,000 readings."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a small monitoring network dataset with edge-case values and rows."""
    return write_edge_case_dataset(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a dataset with no readings."""
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def dataset(spark: SparkSession, tmp_path) -> Callable[..., Dataset]:
    """Return a factory that builds a dataset from the given rows; see `write_dataset`."""
    dataset_ids = itertools.count()
    return lambda *args, **kwargs: Dataset(
        spark, write_dataset(tmp_path / f"data-{next(dataset_ids)}", *args, **kwargs)
    )


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark config values, and restore the originals on teardown."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
