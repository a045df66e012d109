"""Jobs that look for spreading threats, scans and unusual traffic in firewall lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logvec.operators import hunting, identities
from logvec.operators.firewall import parse_events
from logvec.plans import firewall
from logvec.session import ensure_context_checkpoint_dir, run_folder, use_utc
from logvec.sources import read_table
from logvec.specs import THREAT, TRAFFIC


def internal_scan_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Internal hosts with far more distinct ports or peers on a day than in the week before."""
    use_utc(spark)
    return hunting.scan_suspects(parse_events(read_table(spark, data_dir, "fw_archive")))


def threat_contact_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts that a critical threat may have reached through later internal connections."""
    ensure_context_checkpoint_dir(spark)
    return hunting.contact_trace(firewall.threat_events(spark, data_dir),
                                 firewall.traffic_events(spark, data_dir))


def threat_traffic_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each serious threat event with its host's traffic ten minutes before and after."""
    return hunting.threat_context(firewall.threat_events(spark, data_dir),
                                  firewall.traffic_events(spark, data_dir))


def threat_source_lookback(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Internal hosts that had contact with a dangerous outside address in the archived weeks.

    The addresses are written first. Spark knows the size of that table, and so
    broadcasts it if it is small.
    """
    use_utc(spark)
    path = out or run_folder(spark, "threat_sources")
    hunting.threat_sources(firewall.threat_events(spark, data_dir)).write.mode("overwrite").parquet(path)
    archived = hunting.line_events(read_table(spark, data_dir, "fw_archive"), TRAFFIC)
    return hunting.earlier_contacts(archived, spark.read.schema("suspect STRING").parquet(path))


def clockwork_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived connections that an internal host opened to one address at an even pace."""
    use_utc(spark)
    return hunting.clockwork_contacts(parse_events(read_table(spark, data_dir, "fw_archive")))


def threat_incidents(spark: SparkSession, data_dir: str, sessions: DataFrame) -> DataFrame:
    """Each host's threat alarms as incidents, with the person last known at that address."""
    ensure_context_checkpoint_dir(spark)
    use_utc(spark)
    return hunting.incidents(hunting.line_events(read_table(spark, data_dir, "fw_syslog"), THREAT), sessions)


def identity_traffic(spark: SparkSession, data_dir: str, sessions: DataFrame) -> DataFrame:
    """How much each person used the network per day, from how many hosts."""
    ensure_context_checkpoint_dir(spark)
    return identities.traffic_usage(firewall.traffic_events(spark, data_dir), sessions)


# Reference SQL (DuckDB, raw tables as views) stating what the jobs return.

def _internal(address: str) -> str:
    return f"regexp_full_match({address}, '10\\.20(\\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){{2}}')"


INTERNAL_SCAN_SUSPECTS_SQL = f"""
WITH d AS (
  SELECT source_address AS host, CAST(start_time_timestamp AS DATE) AS day,
         count(DISTINCT destination_port) AS ports,
         count(DISTINCT destination_address) FILTER (WHERE destination_address <> source_address) AS peers
  FROM ({firewall.TRAFFIC_EVENTS_SQL}) e
  WHERE start_time_timestamp IS NOT NULL AND {_internal('source_address')} GROUP BY ALL),
j AS (
  SELECT d.host, d.day, d.ports, d.peers, median(b.ports) AS usual_ports, median(b.peers) AS usual_peers
  FROM d JOIN d b ON b.host = d.host AND b.day BETWEEN d.day - 7 AND d.day - 1
  GROUP BY ALL HAVING count(*) >= 3)
SELECT *, ports >= 20 AND ports > 5 * usual_ports AS port_jump,
       peers >= 20 AND peers > 5 * usual_peers AS peer_jump
FROM j WHERE port_jump OR peer_jump
""".replace("relay, value,", "value,").replace("FROM fw_syslog", "FROM fw_archive")

THREAT_CONTACT_TRACE_SQL = f"""
WITH RECURSIVE seeds AS (
  SELECT host, min(receive_time_timestamp) AS seen_at FROM ({firewall.THREAT_EVENTS_SQL}) e
  WHERE severity = 'critical' AND receive_time_timestamp IS NOT NULL AND {_internal('host')} GROUP BY host),
contacts AS (
  SELECT DISTINCT source_address AS a, destination_address AS b, start_time_timestamp AS seen_at
  FROM ({firewall.TRAFFIC_EVENTS_SQL}) e
  WHERE action = 'allow' AND source_address <> destination_address AND start_time_timestamp IS NOT NULL
    AND {_internal('source_address')} AND {_internal('destination_address')}),
reached AS (
  SELECT host, seen_at FROM seeds
  UNION
  SELECT c.b, c.seen_at FROM reached r JOIN contacts c ON c.a = r.host AND c.seen_at >= r.seen_at)
SELECT host, min(seen_at) AS reached_at, host IN (SELECT host FROM seeds) AS is_seed
FROM reached GROUP BY host"""

THREAT_TRAFFIC_CONTEXT_SQL = f"""
WITH h AS (
  SELECT line_id, host, receive_time_timestamp AS threat_time, threat_id, severity
  FROM ({firewall.THREAT_EVENTS_SQL}) e
  WHERE severity IN ('high', 'critical') AND receive_time_timestamp IS NOT NULL),
t AS (
  SELECT host, start_time_timestamp AS at, bytes_sent,
         CASE WHEN source_address = destination_address THEN NULL
              WHEN host = source_address THEN destination_address ELSE source_address END AS peer
  FROM ({firewall.TRAFFIC_EVENTS_SQL}) e WHERE start_time_timestamp IS NOT NULL),
p AS (
  SELECT h.line_id, t.peer, t.bytes_sent, t.at < h.threat_time AS before
  FROM h JOIN t ON t.host = h.host AND t.at >= h.threat_time - INTERVAL 10 MINUTE
               AND t.at < h.threat_time + INTERVAL 10 MINUTE),
c AS (
  SELECT line_id, count(*) FILTER (WHERE before) AS events_before,
         count(*) FILTER (WHERE NOT before) AS events_after,
         coalesce(sum(bytes_sent) FILTER (WHERE before), 0) AS bytes_sent_before,
         coalesce(sum(bytes_sent) FILTER (WHERE NOT before), 0) AS bytes_sent_after
  FROM p GROUP BY line_id),
n AS (
  SELECT line_id, count(*) AS new_peers
  FROM (SELECT line_id, peer FROM p WHERE peer IS NOT NULL GROUP BY ALL HAVING NOT bool_or(before)) x
  GROUP BY line_id)
SELECT h.*, coalesce(events_before, 0) AS events_before, coalesce(events_after, 0) AS events_after,
       CAST(coalesce(bytes_sent_before, 0) AS DECIMAL(38, 0)) AS bytes_sent_before,
       CAST(coalesce(bytes_sent_after, 0) AS DECIMAL(38, 0)) AS bytes_sent_after,
       coalesce(new_peers, 0) AS new_peers
FROM h LEFT JOIN c USING (line_id) LEFT JOIN n USING (line_id)"""


_ARCHIVED_SQL = firewall.TRAFFIC_EVENTS_SQL.replace("relay, value,", "value,").replace("FROM fw_syslog", "FROM fw_archive")

THREAT_SOURCE_LOOKBACK_SQL = f"""
WITH suspects AS (
  SELECT DISTINCT CASE WHEN host = source_address THEN destination_address ELSE source_address END AS suspect
  FROM ({firewall.THREAT_EVENTS_SQL}) e
  WHERE severity IN ('high', 'critical') AND source_address IS DISTINCT FROM destination_address),
contacts AS (
  SELECT *, CASE WHEN source_address = destination_address THEN NULL
                 WHEN host = source_address THEN destination_address ELSE source_address END AS suspect
  FROM ({_ARCHIVED_SQL}) e
  WHERE start_time_timestamp IS NOT NULL AND {_internal('host')}
    AND line_id IN (SELECT min(line_id) FROM fw_archive GROUP BY value))
SELECT suspect, host, count(*) AS contacts, count(*) FILTER (WHERE source_address = host) AS opened_by_host,
       min(start_time_timestamp) AS first_contact, max(start_time_timestamp) AS last_contact,
       CAST(sum(coalesce(bytes_sent, 0)::HUGEINT + coalesce(bytes_received, 0)) AS DECIMAL(38, 0)) AS bytes
FROM contacts JOIN suspects USING (suspect) WHERE NOT {_internal('suspect')} GROUP BY ALL"""

CLOCKWORK_CONTACTS_SQL = f"""
WITH t AS (
  SELECT DISTINCT source_address AS host, destination_address AS peer, start_time_timestamp AS seen_at
  FROM ({_ARCHIVED_SQL}) e
  WHERE start_time_timestamp IS NOT NULL AND {_internal('source_address')} AND destination_address <> source_address),
g AS (SELECT *, epoch(seen_at) - epoch(lag(seen_at) OVER (PARTITION BY host, peer ORDER BY seen_at)) AS gap FROM t),
m AS (SELECT host, peer, count(gap) AS gaps, median(gap) AS typical_gap, min(seen_at) AS first_contact,
             max(seen_at) AS last_contact FROM g GROUP BY ALL HAVING count(gap) >= 10)
SELECT host, peer, gaps, count(*) FILTER (WHERE 10 * abs(gap - typical_gap) <= typical_gap) AS steady_gaps,
       typical_gap, first_contact, last_contact
FROM m JOIN g USING (host, peer) GROUP BY ALL
HAVING 5 * count(*) FILTER (WHERE 10 * abs(gap - typical_gap) <= typical_gap) >= 4 * gaps"""
