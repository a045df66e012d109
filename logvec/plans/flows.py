"""Batch jobs over compact flow files and the configured host roster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logvec.functions.fields import capped, safe_sum
from logvec.operators import datasets
from logvec.operators.ranking import top_k
from logvec.session import use_utc
from logvec.sources import flows, read_table
from logvec.specs import INTERNAL_MARKER

COHORT_FOLDERS = ("normal", "abnormal")
DISCOVERY_FOLDERS = ("v6",)
TOP_HOSTS = 1000


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "flow_logs")


def roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "host_roster")


def flow_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed flow records of every file."""
    return flows.flow_csv_scan(_lines(spark, data_dir))


def dated_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: folder, date from its name (null if undated) and line count."""
    return flows.dated_file_scan(_lines(spark, data_dir))


def network_minute_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per minute over all hosts: records and bytes received and sent."""
    records = flow_csv_scan(spark, data_dir).where(F.col("start_time").isNotNull())
    return (records.groupBy(F.date_trunc("minute", "start_time").alias("window_start"))
            .agg(F.count(F.lit(1)).alias("occurance"), safe_sum("byte_receive").alias("byte_receive"),
                 safe_sum("byte_send").alias("byte_send")))


def first_minutes(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The earliest ``n`` minutes of network-wide flow totals, in time order."""
    return network_minute_totals(spark, data_dir).orderBy("window_start").limit(n)


def cohort_files(spark: SparkSession, data_dir: str, folders: tuple = COHORT_FOLDERS) -> DataFrame:
    """Dated files of the cohort (or other) folders: one row per file."""
    return flows.dated_files(_lines(spark, data_dir), folders)


def cohort_records(spark: SparkSession, data_dir: str, files: DataFrame | None = None) -> DataFrame:
    """Records of dated cohort files, on their file's day, credited to roster hosts
    of the file's cohort (once per distinct host on either end)."""
    records = flows.dated_flows(_lines(spark, data_dir), COHORT_FOLDERS, files)
    return datasets.credit_endpoints(datasets.on_file_day(records),
                                     roster(spark, data_dir), match_cohort=True)


def cohort_host_minute_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per roster host and minute of its cohort's files: records and byte sums."""
    points = datasets.minute_points(cohort_records(spark, data_dir), ["host", "cohort"])
    return points.select("host", "cohort", "day", "window_start", "appearance",
                         capped("byte_receive").alias("byte_receive"), capped("byte_send").alias("byte_send"))


def attribute_host_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cohort-file record attributed to its source if listed, else its destination."""
    records = flows.flow_csv_scan(
        _lines(spark, data_dir).where(flows.in_folders(F.col("file_name"), COHORT_FOLDERS)))
    listed = roster(spark, data_dir).select(F.col("host").alias("_listed")).distinct()
    joined = records.join(listed, records["source_ip"] == listed["_listed"], "left")
    return joined.select("file_name", "line_no",
                         F.when(F.col("_listed").isNotNull(), F.col("source_ip"))
                         .otherwise(F.col("dest_ip")).alias("host"))


def cohort_days(spark: SparkSession, data_dir: str, folders: tuple = COHORT_FOLDERS,
                files: DataFrame | None = None) -> list:
    """Dated days of files in ``folders`` (one per calendar day, so few)."""
    return flows.file_days(files if files is not None else cohort_files(spark, data_dir, folders))


def user_daily_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per roster host and dated day: records, active minutes, bytes, first and last seen."""
    files = cohort_files(spark, data_dir)
    credited = cohort_records(spark, data_dir, files)
    per_day = (credited.groupBy("host", "day")
               .agg(F.count(F.lit(1)).alias("records"),
                    F.countDistinct(F.date_trunc("minute", "start_time")).alias("active_minutes"),
                    safe_sum("byte_receive").alias("byte_receive"),
                    safe_sum("byte_send").alias("byte_send"),
                    F.min("start_time").alias("first_seen"), F.max("start_time").alias("last_seen")))
    grid = datasets.day_grid(roster(spark, data_dir).select("host", "cohort"),
                             cohort_days(spark, data_dir, files=files))
    zero = F.lit(0).cast("bigint")
    return (grid.join(per_day, ["host", "day"], "left")
            .select("host", "cohort", "day",
                    F.coalesce("records", zero).alias("records"),
                    F.coalesce("active_minutes", zero).alias("active_minutes"),
                    F.coalesce("byte_receive", zero).alias("byte_receive"),
                    F.coalesce("byte_send", zero).alias("byte_send"),
                    "first_seen", "last_seen"))


def roster_day_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every roster host on every dated cohort day, with its active minutes."""
    files = cohort_files(spark, data_dir)
    points = datasets.minute_points(cohort_records(spark, data_dir, files), ["host", "cohort"])
    minutes = points.groupBy("host", "day").agg(F.count(F.lit(1)).alias("active_minutes"))
    grid = datasets.day_grid(roster(spark, data_dir).select("host", "cohort"),
                             cohort_days(spark, data_dir, files=files))
    active = F.coalesce("active_minutes", F.lit(0)).cast("bigint")
    return (grid.join(minutes, ["host", "day"], "left")
            .select("host", "cohort", "day", active.alias("active_minutes"),
                    (active == 0).alias("silent")))


def discovery_records(spark: SparkSession, data_dir: str, files: DataFrame | None = None
                      ) -> DataFrame:
    """Records of the dated discovery (v6) files, whatever their times."""
    return flows.dated_flows(_lines(spark, data_dir), DISCOVERY_FOLDERS, files)


def distinct_internal_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct endpoint addresses of the discovery files carrying the internal marker."""
    return datasets.distinct_marked_hosts(discovery_records(spark, data_dir), INTERNAL_MARKER)


def distinct_external_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-empty endpoint addresses of the discovery files without the marker."""
    return datasets.distinct_marked_hosts(discovery_records(spark, data_dir), INTERNAL_MARKER,
                                          internal=False).select(F.col("host").alias("peer"))


def approx_internal_host_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct internal hosts (HyperLogLog++, 0.5% relative error)."""
    ends = discovery_records(spark, data_dir).select(
        F.explode(F.array("source_ip", "dest_ip")).alias("host"))
    return (ends.where(F.col("host").contains(INTERNAL_MARKER))
            .agg(F.approx_count_distinct("host", 0.005).alias("host_count")))


def top_hosts(spark: SparkSession, data_dir: str, n: int = TOP_HOSTS) -> DataFrame:
    """The ``n`` discovered hosts taking part in the most records (ties by host)."""
    counts = datasets.host_appearance(discovery_records(spark, data_dir))
    ranked = top_k(counts, [], [F.col("appearance").desc(), F.col("host").asc()], n)
    return ranked.select(F.col("rank").cast("int"), "host", "appearance")


# Reference SQL (DuckDB, raw tables as views) stating what the jobs return.

def _text(i: int) -> str:
    return f"nullif(p[{i + 1}], '')"


def _counter(i: int) -> str:
    return f"CASE WHEN regexp_full_match(p[{i + 1}], '[+-]?[0-9]+') THEN TRY_CAST(p[{i + 1}] AS BIGINT) END"


def _time(i: int) -> str:
    return f"try_strptime(p[{i + 1}], '%Y/%m/%d %H:%M:%S')"


FLOW_CSV_SCAN_SQL = f"""
SELECT file_name, line_no, {', '.join(
    (_time(i) if c in ('receive_time', 'start_time') else
     _counter(i) if c in ('byte_receive', 'byte_send', 'packet_receive', 'packet_send') else
     _text(i)) + ' AS ' + c
    for i, c in enumerate(('receive_time', 'type', 'source_ip', 'from_port', 'dest_ip', 'to_port',
                           'application', 'action', 'session_end', 'byte_receive', 'byte_send',
                           'ip_protocol', 'packet_receive', 'packet_send', 'start_time')))},
       1 AS occurance
FROM (SELECT *, string_split(regexp_replace(line, '[ \\t\\r\\n]+$', ''), ',') AS p FROM flow_logs) s
WHERE len(p) >= 15"""

FILE_DAYS_SQL = r"""
SELECT file_name, folder,
       CASE WHEN folder IN ('normal', 'abnormal') AND regexp_matches(name, '^.*_(\d+_\d+).*')
              THEN try_strptime('2018-' || replace(regexp_extract(name, '^.*_(\d+_\d+).*', 1), '_', '-'),
                                '%Y-%m-%d')::DATE
            WHEN folder = 'v6' AND regexp_matches(name, '^.*_(\d+-\d+).*')
              THEN try_strptime('2019-' || regexp_extract(name, '^.*_(\d+-\d+).*', 1), '%Y-%m-%d')::DATE
       END AS day
FROM (SELECT DISTINCT file_name, split_part(file_name, '/', 1) AS folder,
             regexp_extract(file_name, '[^/]*$') AS name FROM flow_logs) f"""

DATED_FILE_SCAN_SQL = f"""
SELECT d.file_name, folder, day, day IS NOT NULL AS dated, n AS line_count
FROM ({FILE_DAYS_SQL}) d JOIN (SELECT file_name, count(*) AS n FROM flow_logs GROUP BY 1) c
USING (file_name)"""

NETWORK_MINUTE_TOTALS_SQL = f"""
SELECT date_trunc('minute', start_time) AS window_start, count(*) AS occurance,
       CAST(sum(byte_receive) AS BIGINT) AS byte_receive, CAST(sum(byte_send) AS BIGINT) AS byte_send
FROM ({FLOW_CSV_SCAN_SQL}) r WHERE start_time IS NOT NULL GROUP BY 1"""

FIRST_MINUTES_SQL = f"SELECT * FROM ({NETWORK_MINUTE_TOTALS_SQL}) t ORDER BY window_start LIMIT 20"

CREDITED_COHORT_RECORDS_SQL = f"""
SELECT r.file_name, r.line_no, e.host, ro.cohort, d.day, r.start_time,
       r.byte_receive, r.byte_send
FROM ({FLOW_CSV_SCAN_SQL}) r
JOIN ({FILE_DAYS_SQL}) d USING (file_name)
CROSS JOIN LATERAL (SELECT unnest(list_distinct([r.source_ip, r.dest_ip])) AS host) e
JOIN host_roster ro ON ro.host = e.host AND ro.cohort = d.folder
WHERE d.folder IN ('normal', 'abnormal') AND d.day IS NOT NULL
  AND r.start_time IS NOT NULL AND CAST(r.start_time AS DATE) = d.day"""

COHORT_HOST_MINUTE_TOTALS_SQL = f"""
SELECT host, cohort, day, date_trunc('minute', start_time) AS window_start, count(*) AS appearance,
       CAST(coalesce(sum(byte_receive), 0) AS BIGINT) AS byte_receive,
       CAST(coalesce(sum(byte_send), 0) AS BIGINT) AS byte_send
FROM ({CREDITED_COHORT_RECORDS_SQL}) c GROUP BY ALL"""

ATTRIBUTE_HOST_LIST_SQL = f"""
SELECT file_name, line_no,
       CASE WHEN source_ip IN (SELECT host FROM host_roster) THEN source_ip ELSE dest_ip END AS host
FROM ({FLOW_CSV_SCAN_SQL}) r WHERE split_part(file_name, '/', 1) IN ('normal', 'abnormal')"""

COHORT_GRID_SQL = f"""
SELECT ro.host, ro.cohort, d.day FROM host_roster ro,
  (SELECT DISTINCT day FROM ({FILE_DAYS_SQL}) f
   WHERE folder IN ('normal', 'abnormal') AND day IS NOT NULL) d"""

USER_DAILY_ACTIVITY_SUMMARY_SQL = f"""
SELECT g.host, g.cohort, g.day, coalesce(records, 0) AS records,
       coalesce(active_minutes, 0) AS active_minutes, coalesce(byte_receive, 0) AS byte_receive,
       coalesce(byte_send, 0) AS byte_send, first_seen, last_seen
FROM ({COHORT_GRID_SQL}) g LEFT JOIN (
  SELECT host, day, count(*) AS records,
         count(DISTINCT date_trunc('minute', start_time)) AS active_minutes,
         CAST(sum(byte_receive) AS BIGINT) AS byte_receive, CAST(sum(byte_send) AS BIGINT) AS byte_send,
         min(start_time) AS first_seen, max(start_time) AS last_seen
  FROM ({CREDITED_COHORT_RECORDS_SQL}) c GROUP BY ALL) a USING (host, day)"""

ROSTER_DAY_GRID_SQL = f"""
SELECT g.host, g.cohort, g.day, coalesce(n, 0) AS active_minutes, coalesce(n, 0) = 0 AS silent
FROM ({COHORT_GRID_SQL}) g LEFT JOIN (
  SELECT host, day, count(*) AS n FROM ({COHORT_HOST_MINUTE_TOTALS_SQL}) m GROUP BY ALL) a
USING (host, day)"""

DISCOVERY_ENDPOINTS_SQL = f"""
SELECT r.file_name, r.line_no, r.source_ip, r.dest_ip, d.day
FROM ({FLOW_CSV_SCAN_SQL}) r JOIN ({FILE_DAYS_SQL}) d USING (file_name)
WHERE d.folder = 'v6' AND d.day IS NOT NULL"""

DISTINCT_INTERNAL_HOSTS_SQL = f"""
SELECT DISTINCT h AS host FROM (SELECT unnest([source_ip, dest_ip]) AS h
                                FROM ({DISCOVERY_ENDPOINTS_SQL}) r) e
WHERE h LIKE '%lan_ip%'"""

DISTINCT_EXTERNAL_PEERS_SQL = f"""
SELECT DISTINCT h AS peer FROM (SELECT unnest([source_ip, dest_ip]) AS h
                                FROM ({DISCOVERY_ENDPOINTS_SQL}) r) e
WHERE h IS NOT NULL AND h <> '' AND h NOT LIKE '%lan_ip%'"""

TOP_HOSTS_SQL = f"""
SELECT CAST(rank AS INT) AS rank, host, appearance FROM (
  SELECT host, appearance, row_number() OVER (ORDER BY appearance DESC, host) AS rank FROM (
    SELECT h.host, count(*) AS appearance
    FROM ({DISCOVERY_ENDPOINTS_SQL}) r
    JOIN ({DISTINCT_INTERNAL_HOSTS_SQL}) h ON h.host = r.source_ip OR h.host = r.dest_ip
    GROUP BY h.host) a) t
WHERE rank <= 1000"""
