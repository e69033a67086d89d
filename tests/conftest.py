"""Shared fixtures for the Spark session and test data directories."""

import io
import os
from collections.abc import Iterator
from contextlib import redirect_stdout

import hypothesis
import pytest
from pyspark.sql import SparkSession

from rollbook.session import get_session
from rollbook.sources.layouts import LAYOUTS, STORED_TABLES
from rollbook.sources.storage import SHARED_DIR_CONF_KEY
from tests.awkward import write_edge_case_tables
from tests.builders import write_test_table

# Disable Hypothesis deadlines because Spark's load on the machine makes per-example timings unreliable.
hypothesis.settings.register_profile("beside_spark", deadline=None, derandomize=True)
hypothesis.settings.load_profile("beside_spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a local session in a time zone with daylight saving time, which must not affect any result."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.session.timeZone": "America/Chicago",
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(SHARED_DIR_CONF_KEY, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config for the duration of the test."""
    original_conf = {}

    def set_conf(settings: dict[str, object]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def written_plans(spark, monkeypatch) -> list[str]:
    """Capture the formatted query plan of every DataFrame written during the test."""
    df_class, plans = type(spark.range(0)), []
    original_write = df_class.write.fget

    def capture_plan_and_write(df):
        with redirect_stdout(io.StringIO()) as stdout:
            df.explain("formatted")
        plans.append(stdout.getvalue())
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(capture_plan_and_write))
    return plans


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a realistic dataset of a few thousand students."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return the path to a realistic dataset large enough to exercise sketch estimation and evaluate models."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    dataset_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(dataset_dir, seed=1)
    return str(dataset_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    dataset_dir = tmp_path_factory.mktemp("empty")
    for table in (*LAYOUTS, *STORED_TABLES):
        write_test_table(dataset_dir, table, [])
    return str(dataset_dir)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request) -> str:
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(f"{request.param}_dir")
