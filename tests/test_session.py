"""Tests for reading files through a secondary SparkSession."""

from tallyhouse.session import build_session, read_many_files


def test_read_many_files_works_after_session_is_reopened_with_application_config(spark):
    reopened_session = build_session(settings={"spark.task.maxFailures": "3"})
    assert reopened_session.sparkContext is spark.sparkContext
    config_df = read_many_files(
        reopened_session,
        lambda session: session.sql("SET spark.sql.files.openCostInBytes"),
    )
    assert [row.value for row in config_df.collect()] == ["256k"]
