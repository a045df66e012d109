"""Compact flow records from firewall events, with lasting pseudonyms for addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logvec.functions import ipv4_in_network
from logvec.functions.times import parse_time
from logvec.specs import (DEFAULT_INTERNAL_NETWORK, FLOW_COLUMNS, FLOW_TIME_FORMAT, FLOW_TIMES, INTERNAL_MARKER,
                          RECORD_TIME_FORMAT)

# Flow column -> firewall column of the same meaning, where their names differ.
SAME_MEANING = {
    "type": "threat_content_type", "source_ip": "source_address", "from_port": "source_port",
    "dest_ip": "destination_address", "to_port": "destination_port", "session_end": "session_end_reason",
    "byte_receive": "bytes_received", "byte_send": "bytes_sent", "ip_protocol": "protocol",
    "packet_receive": "packets_received", "packet_send": "packets_sent", "start_time": "start_time_timestamp",
}
ADDRESSES = ("source_ip", "dest_ip")
NAMES_SCHEMA = "address STRING, name STRING"


def flow_records(traffic: DataFrame) -> DataFrame:
    """Traffic events (with their ``receive_time``) in the columns of flow files, with real addresses.

    Flow files know no quoting, so each comma and line break in a text becomes a space.
    """
    columns = []
    for name in FLOW_COLUMNS:
        value = F.col(SAME_MEANING.get(name, name))
        if name == "receive_time":
            value = parse_time(value, RECORD_TIME_FORMAT)
        elif name not in ADDRESSES and dict(traffic.dtypes)[SAME_MEANING.get(name, name)] == "string":
            value = F.translate(value, ",\r\n", "   ")
        columns.append(value.alias(name))
    return traffic.select("line_id", F.to_date("start_time_timestamp").alias("day"), *columns)


def name_addresses(records: DataFrame, path: str, internal: str = DEFAULT_INTERNAL_NETWORK) -> DataFrame:
    """Add names for new addresses of ``records`` to the table at ``path``; return that table.

    Names are drawn at random, so only the table tells which address has which name. Those of
    ``internal`` addresses hold the marker that discovery jobs look for.
    """
    spark = records.sparkSession
    spark.createDataFrame([], NAMES_SCHEMA).write.mode("append").parquet(path)
    known = spark.read.schema(NAMES_SCHEMA).parquet(path)
    found = (records.select(F.explode(F.array(*ADDRESSES)).alias("address")).where("address IS NOT NULL").distinct()
             .join(known, "address", "left_anti"))
    kind = F.when(ipv4_in_network(F.col("address"), internal), f"{INTERNAL_MARKER}_").otherwise("wan_")
    (found.select("address", F.concat(kind, F.replace(F.uuid(), F.lit("-"), F.lit(""))).alias("name"))
     .write.mode("append").parquet(path))
    return spark.read.schema(NAMES_SCHEMA).parquet(path)


def pseudonymise(records: DataFrame, names: DataFrame) -> DataFrame:
    """``records`` with both addresses replaced by their names; null stays null."""
    columns = records.columns
    for column in ADDRESSES:
        named = names.select(F.col("address").alias(column), F.col("name").alias("_name"))
        records = records.join(named, column, "left").drop(column).withColumnRenamed("_name", column)
    return records.select(*columns)


def flow_lines(records: DataFrame) -> DataFrame:
    """Each record as a line of the flow file of its day."""
    texts = [F.date_format(c, FLOW_TIME_FORMAT) if c in FLOW_TIMES else F.col(c).cast("string") for c in FLOW_COLUMNS]
    return records.select(F.concat(F.lit("flows_v6_"), F.date_format("day", "MM-dd"), F.lit(".log")).alias("file"),
                          F.concat_ws(",", *[F.coalesce(t, F.lit("")) for t in texts]).alias("line"))
