from pyspark.sql import SparkSession

from tripflow.session import create_stream_reader


def test_stream_session_inherits_non_modifiable_config_and_isolates_changes(spark):
    # Attaching to a running session stores core options in its config, even though ``conf.set`` rejects them.
    options = {"spark.executor.memory": "3g", "spark.sql.shuffle.partitions": "5"}
    parent_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession(), options
    )
    stream_session = (
        create_stream_reader(parent_session).format("rate").load().sparkSession
    )
    assert {name: stream_session.conf.get(name) for name in options} == options
    stream_session.conf.set("spark.sql.shuffle.partitions", "2")
    assert parent_session.conf.get("spark.sql.shuffle.partitions") == "5"
