"""Parquet tables named ``<name>.parquet`` inside a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the raw tables, so streams need no inference.
RAW_SCHEMAS = {
    "fw_syslog": "line_id BIGINT, arrival_ts TIMESTAMP, relay STRING, value STRING",
    "flow_logs": "file_name STRING, line_no BIGINT, line STRING",
    "ldap_logs": "file_name STRING, line_no BIGINT, line STRING",
    "bus_messages": ("msg_id BIGINT, topic STRING, publish_ts TIMESTAMP, "
                     "msg_key STRING, msg_value STRING"),
    "host_roster": "host STRING, cohort STRING, member_no INT, added_on DATE, note STRING",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one table; filters and projections reach the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one table as it lands.

    A table may be a single Parquet file or a folder of them; the path is given
    as a pattern (the last letter as a one-letter class) because the file
    stream source lists patterns but not single files.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")
