from pathlib import Path
from threading import Barrier

import pytest

from tripflow.filesystem import Files
from tripflow.lake import Lake
from tripflow.settings import Settings
from tripflow.sinks.database import Database
from tripflow.sources.topic import KafkaTopic
from tripflow.workspace import materialize, passing_tables, run_concurrently


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(file.startswith(checkpoint_uri) for file in files)


def test_steps_run_concurrently_and_inherit_job_group(spark):
    both_started = Barrier(2, timeout=30)

    def step() -> str:
        both_started.wait()
        return spark.sparkContext.getLocalProperty("spark.jobGroup.id")

    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        assert run_concurrently(spark, step, step) == ["nightly", "nightly"]
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_settings_load_from_env_and_omit_secrets_from_repr(spark):
    # These addresses and credentials are dummy test values.
    settings = Settings.from_env(
        {
            "TRIPFLOW_LAKE_ROOT": "s3a://example-lake/",
            "TRIPFLOW_S3_SECRET_KEY": "made-up-secret",
            "TRIPFLOW_KAFKA_SERVERS": "broker.example:9092",
            "TRIPFLOW_KAFKA_TOPIC": "",
            "TRIPFLOW_DATABASE_URL": "jdbc:postgresql://db.example/live",
            "TRIPFLOW_DATABASE_PASSWORD": "made-up-password",
        }
    )
    lake = Lake(spark, settings)
    assert lake.silver == "s3a://example-lake/silver/trips"
    assert lake.topic == KafkaTopic("broker.example:9092", "station_status")
    assert isinstance(lake.live, Database)
    assert settings.spark_options() == {
        "spark.hadoop.fs.s3a.secret.key": "made-up-secret"
    }
    assert "made-up" not in repr(settings)


def test_lake_root_is_required():
    with pytest.raises(ValueError, match="TRIPFLOW_LAKE_ROOT"):
        Settings.from_env({})


def test_s3_tls_setting_applies_to_spark_and_python_tasks(spark):
    options = Settings.from_env(
        {"TRIPFLOW_LAKE_ROOT": "lake", "TRIPFLOW_S3_TLS": "false"}
    ).spark_options()
    assert options == {"spark.hadoop.fs.s3a.connection.ssl.enabled": "false"}
    hadoop_conf = spark._jsc.hadoopConfiguration()
    for enabled, scheme in (("false", "http"), ("true", "https")):
        hadoop_conf.set("fs.s3a.connection.ssl.enabled", enabled)
        assert Files.of(spark).s3_options["scheme"] == scheme


def test_cleanup_removes_only_unretained_tables_in_own_scope(spark):
    def list_table_labels() -> list[str]:
        return sorted(
            path.name.split("-")[1]
            for path in Path(spark.conf.get("spark.checkpoint.dir")).glob("*/pass-*")
        )

    materialize(spark.range(1), "pass-outside")
    with passing_tables() as retain_outer:
        with passing_tables() as retain_inner:
            materialize(spark.range(1), "pass-first")
            retain_inner(materialize(spark.range(1), "pass-second"))
        assert list_table_labels() == ["outside", "second"]
        retain_outer()
    assert list_table_labels() == ["outside"]
