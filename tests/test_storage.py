"""Tests for the shared directory and atomic publishing."""

from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from rollbook.errors import ReconciliationError, JobError, OutputExistsError
from rollbook.sources.storage import (
    cleanup_intermediates,
    exists,
    materialize,
    new_temp_path,
    publish,
    publish_once,
    get_shared_dir,
)


def test_materialize_writes_to_shared_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_shared_dir(spark).removeprefix("file:") in path for path in files
    )


def test_cleanup_intermediates_preserves_outputs(spark):
    intermediate_df = materialize(spark.range(3))
    output_df = publish(intermediate_df, new_temp_path(spark, "output"))
    cleanup_intermediates(spark)
    assert output_df.count() == 3 and not any(
        exists(spark, path) for path in intermediate_df.inputFiles()
    )


def test_shared_dir_must_be_configured_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(JobError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


def test_publish_does_not_overwrite_existing_output(spark, tmp_path):
    path = f"{tmp_path}/table [1]"
    original_df = publish(spark.range(3), path)
    with pytest.raises(OutputExistsError):
        publish(spark.range(5), path)
    assert (
        original_df.count()
        == publish_once(spark, path, lambda: spark.range(5)).count()
        == 3
    )


def test_failed_validation_publishes_nothing(spark, tmp_path):
    def fail_validation(written_df):
        raise ReconciliationError(f"{written_df.count()} rows")

    with pytest.raises(ReconciliationError, match="3 rows"):
        publish(spark.range(3), f"{tmp_path}/table", fail_validation)
    assert not (tmp_path / "table").exists()


def test_failed_write_publishes_nothing(spark, tmp_path):
    failing_df = spark.range(100, numPartitions=4).filter(
        F.assert_true(F.col("id") != 99).isNull()
    )
    with pytest.raises(SparkRuntimeException):
        publish(failing_df, f"{tmp_path}/table")
    assert not (tmp_path / "table").exists()
