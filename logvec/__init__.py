"""logvec: network and directory log analytics on Spark.

Parses firewall syslog lines, compact flow files and directory-proxy logs,
attributes events to hosts, rolls them up per minute, and turns the rollups into
fixed-length scaled activity vectors, severity counts, labelled datasets and
connection sessions. Every job is a DataFrame (or Structured Streaming) plan.
"""

__all__ = ["session", "specs"]
