"""Turn raw firewall traffic into flow files that can be handed out for training."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logvec.operators import pseudonyms
from logvec.operators.firewall import parse_events
from logvec.plans import firewall
from logvec.session import run_folder, use_utc
from logvec.sources import read_table
from logvec.specs import TRAFFIC

TIMED_TRAFFIC = replace(TRAFFIC, fields=((1, "receive_time"), *TRAFFIC.fields))


def pseudonymised_flow_files(spark: SparkSession, data_dir: str, out: str | None = None,
                             private: str | None = None) -> DataFrame:
    """Write traffic as headerless flow files by day, addresses replaced by lasting names.

    ``out`` gets a folder ``file=flows_v6_MM-DD.log`` for each day; a rerun replaces the days
    it writes. ``private`` holds what must not be handed out: ``names`` (addresses and their
    names, which later runs reuse) and ``untimed`` (events without a valid start time).
    Returns the written records with their line ids.
    """
    use_utc(spark)
    out = out or run_folder(spark, "flow_files")
    private = private or run_folder(spark, "flow_names")
    events = parse_events(read_table(spark, data_dir, "fw_syslog"), TIMED_TRAFFIC)
    events.where("start_time_timestamp IS NULL").write.mode("overwrite").parquet(f"{private}/untimed")
    records = pseudonyms.flow_records(events.where("start_time_timestamp IS NOT NULL"))
    named = pseudonyms.pseudonymise(records, pseudonyms.name_addresses(records, f"{private}/names"))
    (pseudonyms.flow_lines(named).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("file").text(out))
    return named


def read_flow_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of written flow files, for ``sources.flows.flow_csv_scan``."""
    return (spark.read.schema("value STRING, file STRING").text(path)
            .select(F.concat(F.lit("v6/"), "file").alias("file_name"), F.col("value").alias("line")))


# Reference SQL (DuckDB, raw tables as views): the records but for the random names.
FLOW_RECORDS_SQL = rf"""
SELECT line_id, CAST(start_time_timestamp AS DATE) AS day,
       try_strptime(nullif(s.f[2], ''), '%Y/%m/%d %H:%M:%S') AS receive_time,
       {', '.join(f"regexp_replace({old}, '[,\r\n]', ' ', 'g') AS {new}" for new, old in (
           ('type', 'threat_content_type'), ('from_port', 'source_port'), ('to_port', 'destination_port'),
           ('application', 'application'), ('action', 'action'), ('session_end', 'session_end_reason'),
           ('ip_protocol', 'protocol')))},
       bytes_received AS byte_receive, bytes_sent AS byte_send, packets_received AS packet_receive,
       packets_sent AS packet_send, start_time_timestamp AS start_time
FROM ({firewall.TRAFFIC_EVENTS_SQL}) e JOIN ({firewall.SPLIT_LINES_SQL}) s USING (line_id)
WHERE start_time_timestamp IS NOT NULL"""
