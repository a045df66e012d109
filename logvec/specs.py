"""Fixed record layouts and constants of the supported log formats."""

from __future__ import annotations

from dataclasses import dataclass

# Firewall record fields kept per log type, as (0-based position, column name).
TRAFFIC_FIELDS = (
    (3, "type"), (4, "threat_content_type"), (7, "source_address"),
    (8, "destination_address"), (14, "application"), (24, "source_port"),
    (25, "destination_port"), (29, "protocol"), (30, "action"),
    (32, "bytes_sent"), (33, "bytes_received"), (35, "start_time"),
    (44, "packets_sent"), (45, "packets_received"), (46, "session_end_reason"),
)
THREAT_FIELDS = (
    (1, "receive_time"), (3, "type"), (4, "threat_content_type"),
    (7, "source_address"), (8, "destination_address"), (32, "threat_id"),
    (34, "severity"),
)
# Traffic counters read as 64-bit integers.
TRAFFIC_COUNTERS = ("bytes_sent", "bytes_received", "packets_sent", "packets_received")

# Text layout of firewall record times.
RECORD_TIME_FORMAT = "yyyy/MM/dd HH:mm:ss"
# Campus network whose addresses a firewall event is credited to.
DEFAULT_INTERNAL_NETWORK = "10.20.0.0/16"
# Severity levels counted into severity vectors, in vector order.
SEVERITY_LEVELS = ("low", "medium", "high", "critical")


@dataclass(frozen=True)
class LogSpec:
    """How one firewall log type is recognised, parsed and rolled up."""

    name: str                 # value of record field 3
    fields: tuple             # (position, column) pairs kept
    counters: tuple           # columns typed as bigint
    time_field: str           # column holding the event time text
    features: tuple           # columns summed per host and minute
    event_topic: str          # topic of parsed events
    rollup_topic: str         # topic of the per-minute changelog

    @property
    def ts_col(self) -> str:
        return f"{self.time_field}_timestamp"

    @property
    def unix_col(self) -> str:
        return f"{self.time_field}_unix_ts"


TRAFFIC = LogSpec("TRAFFIC", TRAFFIC_FIELDS, TRAFFIC_COUNTERS, "start_time",
                  ("appearance", "bytes_received", "bytes_sent"),
                  "traffic_log", "traffic_windowed_appearance")
THREAT = LogSpec("THREAT", THREAT_FIELDS, (), "receive_time", ("appearance",),
                 "threat_log", "threat_windowed_appearance")

# Compact flow file columns, in file order (received bytes before sent bytes).
FLOW_COLUMNS = (
    "receive_time", "type", "source_ip", "from_port", "dest_ip", "to_port",
    "application", "action", "session_end", "byte_receive", "byte_send",
    "ip_protocol", "packet_receive", "packet_send", "start_time",
)
FLOW_TIMES = ("receive_time", "start_time")
FLOW_COUNTERS = ("byte_receive", "byte_send", "packet_receive", "packet_send")
FLOW_TIME_FORMAT = "yyyy/MM/dd HH:mm:ss"
# Dataset features taken from flow records.
FLOW_FEATURES = ("appearance", "byte_receive", "byte_send")
# Substring that marks an internal address in discovery flow files.
INTERNAL_MARKER = "lan_ip"

# Options of JSON messages: a null column stays in the message.
KEEP_NULLS = {"ignoreNullFields": "false"}
