"""Batch jobs over rotated directory-proxy logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logvec.operators import reports, sessions
from logvec.session import run_folder, use_utc
from logvec.sources import read_table


# Session CSV files: a header row, text kept exactly (no trimming), plain times.
CSV_OPTIONS = {"header": "true", "timestampFormat": "yyyy-MM-dd HH:mm:ss",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "ldap_logs")


def rotated_log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with its position, oldest rotated file first, in line order."""
    return sessions.rotated_log_scan(_lines(spark, data_dir))


def parse_ldap_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open, bind and close events recognised in each line, with typed fields."""
    return sessions.parse_ldap_events(_lines(spark, data_dir))


def session_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.ldap_sessions(_lines(spark, data_dir))


def ldap_sessions(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Closed connections, written as CSV with a header, one folder per finish date.

    A rerun replaces the dates it writes.
    """
    path = out or run_folder(spark, "ldap_sessions")
    closed = session_table(spark, data_dir)
    (closed.withColumn("finish_date", F.to_date("finished_time"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("finish_date").options(**CSV_OPTIONS).csv(path))
    schema = ("connection_id STRING, source_ip STRING, source_port STRING, "
              "started_time TIMESTAMP, finished_time TIMESTAMP, cn STRING, ou STRING")
    return (spark.read.options(**CSV_OPTIONS).schema(schema + ", finish_date DATE").csv(path)
            .select("connection_id", "source_ip", "source_port", "started_time",
                    "finished_time", "cn", "ou"))


def unclosed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connections still open after the last line."""
    return sessions.unclosed_connections(_lines(spark, data_dir))


def session_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived sessions that last much longer than their identity's usual ones."""
    use_utc(spark)
    return sessions.duration_outliers(read_table(spark, data_dir, "ldap_archive"))


def directory_user_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cn and day: sessions, connected seconds and distinct client addresses."""
    return reports.directory_user_daily_usage(session_table(spark, data_dir))


def concurrent_sessions_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions open in each minute."""
    return reports.concurrent_sessions_per_minute(session_table(spark, data_dir))


def ou_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ou and finish day: sessions and distinct identities."""
    return reports.ou_daily_summary(session_table(spark, data_dir))


# Reference SQL (DuckDB, raw tables as views) stating what the jobs return.

ROTATED_LOG_SCAN_SQL = r"""
SELECT row_number() OVER (ORDER BY regexp_extract(file_name, '^(.*)/[^/]*$', 1),
                                   TRY_CAST(regexp_extract(file_name, '[^.]*$') AS BIGINT) DESC NULLS LAST,
                                   line_no) AS seq, file_name, line_no, line
FROM ldap_logs"""

# Each line cut at conn=: time and server before it, the connection id and the rest after it.
LDAP_EVENTS_SQL = r"""
WITH cut AS (
  SELECT file_name, line_no, regexp_split_to_array(split_part(line, ' conn=', 1), '\s+') AS head,
         string_split(line, ' conn=')[-1] AS rest
  FROM ldap_logs WHERE contains(line, ' conn=')),
typed AS (
  SELECT file_name, line_no, rest, head[4] = 'proxy1' AS served, regexp_extract(rest, '^[0-9]+') AS connection_id,
         try_strptime(CASE WHEN head[1] = 'Jan' THEN '2020 ' ELSE '2019 ' END || array_to_string(head[1:3], ' '),
                      '%Y %b %d %H:%M:%S') AS event_time,
         split_part(string_split(rest, ' from IP=')[-1], ' (', 1) AS client,
         string_split(rest, 'dn="cn=')[-1] AS name
  FROM cut)
SELECT file_name, line_no, 'open' AS kind, connection_id, event_time,
       array_to_string(string_split(client, ':')[:-2], ':') AS source_ip,
       string_split(client, ':')[-1] AS source_port, NULL AS cn, NULL AS ou
FROM typed WHERE served AND event_time IS NOT NULL AND contains(rest, ' from IP=')
  AND contains(string_split(rest, ' from IP=')[-1], ' (')
UNION ALL
SELECT file_name, line_no, 'bind', connection_id, NULL, NULL, NULL, split_part(name, ',', 1),
       split_part(string_split(name, ',ou=')[-1], ',o=', 1)
FROM typed
WHERE contains(rest, 'dn="cn=') AND contains(name, ',ou=') AND contains(string_split(name, ',ou=')[-1], ',o=')
  AND NOT regexp_matches(split_part(string_split(name, ',ou=')[-1], ',o=', 1), '[0-9]')
UNION ALL
SELECT file_name, line_no, 'close', connection_id, event_time, NULL, NULL, NULL, NULL
FROM typed WHERE served AND event_time IS NOT NULL AND contains(rest, ' closed')"""

PARSE_LDAP_EVENTS_SQL = LDAP_EVENTS_SQL

# Sessions stated by ranges: a close ends the session whose open is the first
# open after the previous close of the id; the identity is the last bind
# between that open and the close.
_ORDERED_EVENTS_SQL = f"""
SELECT e.*, s.seq * 3 + CASE kind WHEN 'open' THEN 0 WHEN 'bind' THEN 1 ELSE 2 END AS pos
FROM ({LDAP_EVENTS_SQL}) e JOIN ({ROTATED_LOG_SCAN_SQL}) s USING (file_name, line_no)"""

_SEGMENTS_SQL = f"""
WITH ev AS ({_ORDERED_EVENTS_SQL}),
closes AS (
  SELECT connection_id, pos AS close_pos, event_time AS finished_time,
         coalesce(lag(pos) OVER (PARTITION BY connection_id ORDER BY pos), -1) AS prev_close
  FROM ev WHERE kind = 'close'),
ends AS (
  SELECT connection_id, close_pos, finished_time, prev_close FROM closes
  UNION ALL
  SELECT connection_id, NULL, NULL, max(pos) FROM ev WHERE kind = 'close' GROUP BY 1
  UNION ALL
  SELECT connection_id, NULL, NULL, -1 FROM ev GROUP BY 1
  HAVING count(*) FILTER (WHERE kind = 'close') = 0),
opened AS (
  SELECT n.*, (SELECT min(o.pos) FROM ev o WHERE o.connection_id = n.connection_id
               AND o.kind = 'open' AND o.pos > n.prev_close
               AND (n.close_pos IS NULL OR o.pos < n.close_pos)) AS open_pos
  FROM ends n)
SELECT o.connection_id, op.source_ip, op.source_port, op.event_time AS started_time,
       o.finished_time, o.close_pos,
       (SELECT arg_max(b.cn, b.pos) FROM ev b WHERE b.connection_id = o.connection_id
        AND b.kind = 'bind' AND b.pos > o.open_pos
        AND (o.close_pos IS NULL OR b.pos < o.close_pos)) AS cn,
       (SELECT arg_max(b.ou, b.pos) FROM ev b WHERE b.connection_id = o.connection_id
        AND b.kind = 'bind' AND b.pos > o.open_pos
        AND (o.close_pos IS NULL OR b.pos < o.close_pos)) AS ou
FROM opened o JOIN ev op ON op.connection_id = o.connection_id AND op.pos = o.open_pos"""

LDAP_SESSIONS_SQL = f"""
SELECT connection_id, source_ip, source_port, started_time, finished_time, cn, ou
FROM ({_SEGMENTS_SQL}) s WHERE close_pos IS NOT NULL"""

UNCLOSED_CONNECTIONS_SQL = f"""
SELECT connection_id, source_ip, source_port, started_time, cn, ou
FROM ({_SEGMENTS_SQL}) s WHERE close_pos IS NULL"""

DIRECTORY_USER_DAILY_USAGE_SQL = f"""
SELECT cn, CAST(started_time AS DATE) AS day, count(*) AS sessions,
       CAST(sum(epoch(finished_time) - epoch(started_time)) AS BIGINT) AS connected_seconds,
       count(DISTINCT source_ip) AS clients
FROM ({LDAP_SESSIONS_SQL}) s WHERE cn IS NOT NULL GROUP BY ALL"""

OU_DAILY_SUMMARY_SQL = f"""
SELECT ou, CAST(finished_time AS DATE) AS day, count(*) AS sessions, count(DISTINCT cn) AS identities
FROM ({LDAP_SESSIONS_SQL}) s GROUP BY ALL"""

CONCURRENT_SESSIONS_PER_MINUTE_SQL = f"""
SELECT m AS minute_start, count(*) AS active_sessions
FROM ({LDAP_SESSIONS_SQL}) s,
     generate_series(date_trunc('minute', started_time), date_trunc('minute', finished_time),
                     INTERVAL 1 MINUTE) g(m)
WHERE finished_time >= date_trunc('minute', started_time)
GROUP BY m"""

SESSION_DURATION_OUTLIERS_SQL = f"""
WITH s AS (
  SELECT *, close_pos IS NULL AS still_open,
         CAST(epoch(coalesce(finished_time, (SELECT max(event_time) FROM ({LDAP_EVENTS_SQL}) e)))
              - epoch(started_time) AS BIGINT) AS seconds
  FROM ({_SEGMENTS_SQL}) a WHERE cn IS NOT NULL),
u AS (SELECT cn, median(seconds) AS usual_seconds FROM s WHERE NOT still_open
      GROUP BY cn HAVING count(*) >= 10)
SELECT connection_id, cn, source_ip, started_time, finished_time, still_open, seconds, usual_seconds
FROM s JOIN u USING (cn) WHERE seconds > 3600 AND seconds > 10 * usual_seconds
""".replace("FROM ldap_logs", "FROM ldap_archive")
