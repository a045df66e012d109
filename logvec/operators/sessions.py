"""Directory-proxy (slapd) logs: line order, event recognition and sessions.

Rotated files are read oldest first (highest rotation number first) and in
line order. Open, bind and close lines are recognised independently; per
connection id the first open starts a session, the last bind after it sets
the identity, and the close emits it and frees the id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logvec.operators.ranking import dense_index

# Opens and closes count from this server only.
SERVER = "proxy1"
# Yearless times: this year for every month but those listed, which get the next.
BASE_YEAR = 2019
NEXT_YEAR_MONTHS = ("Jan",)


def rotation_order(file_name: Column) -> list[Column]:
    """Order keys: collector ascending, rotation number descending (as a number)."""
    collector = F.regexp_extract(file_name, r"^(.*)/[^/]*$", 1)
    rotation = F.substring_index(file_name, ".", -1).try_cast("bigint")
    return [collector.asc(), rotation.desc_nulls_last()]


def rotated_log_scan(lines: DataFrame) -> DataFrame:
    """Every line with ``seq``, its 1-based position oldest file first, in line order."""
    order = rotation_order(F.col("file_name")) + [F.col("line_no").asc()]
    numbered = dense_index(lines.select("file_name", "line_no", "line"), order, "_i")
    return numbered.select((F.col("_i") + 1).alias("seq"), "file_name", "line_no", "line")


def syslog_time(text: Column, base_year: int = BASE_YEAR,
                next_year_months: tuple[str, ...] = NEXT_YEAR_MONTHS) -> Column:
    """A yearless ``Mon d HH:mm:ss`` (day possibly space-padded) as a UTC timestamp.

    The year is added before parsing, so 29 February parses in leap years.
    """
    clean = F.regexp_replace(F.trim(text), r"\s+", " ")
    month = F.lower(F.substring_index(clean, " ", 1))
    year = F.when(month.isin(*[m.lower() for m in next_year_months]), base_year + 1) \
        .otherwise(base_year)
    return F.try_to_timestamp(F.concat(year.cast("string"), F.lit(" "), clean),
                              F.lit("yyyy MMM d H:m:s"))


def parse_ldap_events(lines: DataFrame, carry: tuple[str, ...] = ("file_name", "line_no")
                      ) -> DataFrame:
    """One row per recognised (line, kind): open, bind or close, with typed fields.

    A line is cut once at ``conn=``. The part before has the time and the server;
    what follows the connection id decides the kind: a client address, a
    distinguished name with an ``ou`` free of digits, or the word ``closed``. Opens
    and closes with an unreadable time are not recognised. A line can be more than
    one kind.
    """
    head = F.split(F.substring_index("line", " conn=", 1), r"\s+")
    rest = F.substring_index("line", " conn=", -1)
    cut = lines.where(F.col("line").contains(" conn=")).select(
        *carry, F.get(head, F.lit(3)).alias("_server"),
        syslog_time(F.array_join(F.slice(head, 1, 3), " ")).alias("_time"),
        F.regexp_extract(rest, r"^[0-9]+(?=\s)", 0).alias("connection_id"), rest.alias("_rest"))

    rest = F.col("_rest")
    served = (F.col("_server") == SERVER) & F.col("_time").isNotNull()
    peer = F.substring_index(rest, " from IP=", -1)
    client = F.substring_index(peer, " (", 1)
    port = F.substring_index(client, ":", -1)
    name = F.substring_index(rest, 'dn="cn=', -1)
    unit = F.substring_index(name, ",ou=", -1)
    ou = F.substring_index(unit, ",o=", 1)

    def event(kind: str, **fields: Column) -> Column:
        types = {"event_time": "timestamp", "source_ip": "string", "source_port": "string",
                 "cn": "string", "ou": "string"}
        return F.struct(F.lit(kind).alias("kind"), "connection_id",
                        *[fields.get(n, F.lit(None)).cast(t).alias(n) for n, t in types.items()])

    kinds = F.array(
        F.when(served & rest.contains(" from IP=") & peer.contains(" (") & port.rlike("^[0-9]+$"),
               event("open", event_time=F.col("_time"), source_port=port,
                     source_ip=F.left(client, F.length(client) - F.length(port) - 1))),
        F.when(rest.contains('dn="cn=') & name.contains(",ou=") & unit.contains(",o=")
               & (ou != "") & ~ou.rlike(r"(?U)\d"),
               event("bind", cn=F.substring_index(name, ",", 1), ou=ou)),
        F.when(served & rest.contains(" closed"), event("close", event_time=F.col("_time"))))
    return (cut.where(F.col("connection_id") != "")
            .select(*carry, F.explode(F.array_compact(kinds)).alias("_e")).select(*carry, "_e.*"))


def _segments(events: DataFrame) -> DataFrame:
    """Cut each id's events after every close: ``_segment`` counts earlier closes of the id.

    A running count per id would put all of one id's events in one task. The
    events are instead range-partitioned on (id, position) and pinned with a
    checkpoint, so a busy id spans many ranges; each range counts its closes
    locally, and a small per-(id, range) table of close totals supplies the
    offset of every range.
    """
    from logvec.session import ensure_context_checkpoint_dir

    spark = events.sparkSession
    ensure_context_checkpoint_dir(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (events.repartitionByRange(n, "connection_id", "_pos")
              .withColumn("_range", F.spark_partition_id())
              .checkpoint(eager=True))
    close = (F.col("kind") == "close").cast("long")
    earlier = (Window.partitionBy("connection_id", "_range").orderBy("_pos")
               .rowsBetween(Window.unboundedPreceding, -1))
    local = ranged.withColumn("_local", F.coalesce(F.sum(close).over(earlier), F.lit(0)))
    totals = ranged.groupBy("connection_id", "_range").agg(F.sum(close).alias("_closes"))
    before = (Window.partitionBy("connection_id").orderBy("_range")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select("connection_id", "_range",
                            F.coalesce(F.sum("_closes").over(before), F.lit(0)).alias("_offset"))
    return (local.join(offsets, ["connection_id", "_range"])
            .withColumn("_segment", F.col("_offset") + F.col("_local"))
            .drop("_range", "_local", "_offset"))


def _segment_summary(events: DataFrame) -> DataFrame:
    """Per (id, segment): the first open, the last bind and the close, if any.

    ``_pos`` orders a connection's events: oldest file first, then line, then
    open before bind before close on the same line.
    """
    seg = _segments(events)
    is_open, is_bind, is_close = [F.col("kind") == k for k in ("open", "bind", "close")]
    pos = F.col("_pos")
    return (seg.groupBy("connection_id", "_segment")
            .agg(F.min_by(F.struct("source_ip", "source_port", F.col("event_time").alias("t"),
                                   pos.alias("p")), F.when(is_open, pos)).alias("_open"),
                 F.max_by(F.struct("cn", "ou", pos.alias("p")), F.when(is_bind, pos)).alias("_bind"),
                 F.max_by(F.struct(F.col("event_time").alias("t")), F.when(is_close, pos))
                  .alias("_close"), F.max("event_time").alias("_latest"), F.max("_pos").alias("_last")))


SESSION_COLUMNS = ("connection_id", "source_ip", "source_port", "started_time", "finished_time",
                   "cn", "ou")
# A connection without a close so far, and when the logs last told of it.
LIVE_SCHEMA = ("connection_id STRING, source_ip STRING, source_port STRING, started_time TIMESTAMP, "
               "cn STRING, ou STRING, seen TIMESTAMP")


def _all_sessions(events: DataFrame) -> DataFrame:
    """A row for each segment; one without an open has no ``started_time`` and is no session.

    In a segment the first open starts the session, the last bind after that open
    sets cn and ou, and the close ends it. ``finished_time`` is null while it is live.
    """
    bound = F.col("_bind.p") > F.col("_open.p")
    return _segment_summary(events).select(
        "connection_id", "_open.source_ip", "_open.source_port", F.col("_open.t").alias("started_time"),
        F.col("_close.t").alias("finished_time"), F.when(bound, F.col("_bind.cn")).alias("cn"),
        F.when(bound, F.col("_bind.ou")).alias("ou"), "_latest", "_last")


def sessions_from_events(events: DataFrame) -> DataFrame:
    """Closed sessions from events ordered by ``_pos``.

    Per connection id, events are cut into segments ending at each close. A segment
    without an open (a close or bind with nothing live) emits nothing, and the last,
    unclosed segment emits nothing either.
    """
    return (_all_sessions(events).where("started_time IS NOT NULL AND finished_time IS NOT NULL")
            .select(*SESSION_COLUMNS))


def unclosed_from_events(events: DataFrame) -> DataFrame:
    """Connections live after the last line: an open in the last segment, no close."""
    return (_all_sessions(events).where("started_time IS NOT NULL AND finished_time IS NULL")
            .select(*[c for c in SESSION_COLUMNS if c != "finished_time"]))


def duration_outliers(lines: DataFrame, least_sessions: int = 10, least_seconds: int = 3600,
                      factor: float = 10) -> DataFrame:
    """Sessions, closed or live, that last much longer than their identity's usual ones.

    Usual is the median of the identity's closed sessions, if it has at least
    ``least_sessions``. A live session lasts until the latest open or close in the logs.
    An outlier lasts over ``least_seconds`` and over ``factor`` times the usual.
    """
    found = _all_sessions(ordered_events(lines)).checkpoint()
    latest = found.agg(F.max("_latest")).first()[0]
    until = F.coalesce("finished_time", F.lit(latest).cast("timestamp"))
    timed = (found.where("started_time IS NOT NULL AND cn IS NOT NULL")
             .select("connection_id", "cn", "source_ip", "started_time", "finished_time",
                     F.col("finished_time").isNull().alias("still_open"),
                     (F.unix_seconds(until) - F.unix_seconds("started_time")).alias("seconds")))
    usual = (timed.where("NOT still_open").groupBy("cn")
             .agg(F.percentile("seconds", 0.5).alias("usual_seconds"), F.count(F.lit(1)).alias("_n"))
             .where(F.col("_n") >= least_sessions).drop("_n"))
    long = timed.where(F.col("seconds") > least_seconds)
    return (long.join(usual, "cn").where(F.col("seconds") > factor * F.col("usual_seconds"))
            .select(*timed.columns, "usual_seconds"))


def ordered_events(lines: DataFrame) -> DataFrame:
    """Recognised events of rotated logs with ``_pos``, their order within a connection.

    Only the relative order of one connection's events matters, so no global
    line numbering (and no extra shuffle) is needed: the position is
    (collector, rotation number descending, line, kind).
    """
    collector, rotation = rotation_order(F.col("file_name"))
    events = parse_ldap_events(lines, carry=("file_name", "line_no"))
    kind_no = F.when(F.col("kind") == "open", 0).when(F.col("kind") == "bind", 1).otherwise(2)
    rot = F.substring_index("file_name", ".", -1).try_cast("bigint")
    pos = F.struct(F.regexp_extract("file_name", r"^(.*)/[^/]*$", 1).alias("c"),
                   F.coalesce(-rot, F.lit(2 ** 63 - 1)).alias("r"),
                   F.col("line_no").alias("l"), kind_no.alias("k"))
    return events.withColumn("_pos", pos)


# Place of carried connections: ahead of every line of a log.
CARRIED = -2**63


def carried_events(live: DataFrame) -> DataFrame:
    """Live connections of an earlier run as the open and the bind that made them.

    The bind has the time the connection was last ``seen``.
    """
    place = lambda k: F.struct(F.lit("").alias("c"), F.lit(CARRIED).alias("r"), F.lit(0).cast("bigint").alias("l"),
                               F.lit(k).alias("k"))
    none = F.lit(None).cast("string")
    made = F.array(
        F.struct(F.lit("open").alias("kind"), F.col("started_time").alias("event_time"), "source_ip", "source_port",
                 none.alias("cn"), none.alias("ou"), place(0).alias("_pos")),
        F.struct(F.lit("bind").alias("kind"), F.col("seen").alias("event_time"), none.alias("source_ip"),
                 none.alias("source_port"), "cn", "ou", place(1).alias("_pos")))
    return live.select("connection_id", F.explode(made).alias("_e")).select("connection_id", "_e.*")


def advance_sessions(lines: DataFrame, live: DataFrame, idle_seconds: int | None = None
                     ) -> tuple[DataFrame, DataFrame]:
    """Closed sessions and live connections after ``lines`` that follow an earlier run.

    ``live`` (``LIVE_SCHEMA``) is what that run left; old lines are not read again. With
    ``idle_seconds``, connections without a line for longer, by the time in the logs, are
    forgotten, so a close that comes later is ignored.
    """
    carried = carried_events(live)
    events = ordered_events(lines).select(*carried.columns).unionByName(carried)
    found = _all_sessions(events).where("started_time IS NOT NULL").checkpoint()
    closed = found.where("finished_time IS NOT NULL").select(*SESSION_COLUMNS)
    now = F.lit(found.agg(F.max("_latest")).first()[0]).cast("timestamp")
    # A line may lack a time, so a connection with a new line counts as seen now.
    seen = F.when(F.col("_last.r") == CARRIED, F.col("_latest")).otherwise(now)
    still = (found.where("finished_time IS NULL").withColumn("seen", seen)
             .select(*[c for c in SESSION_COLUMNS if c != "finished_time"], "seen"))
    if idle_seconds is not None:
        still = still.where(F.unix_seconds(now) - F.unix_seconds("seen") <= idle_seconds)
    return closed, still


def ldap_sessions(lines: DataFrame) -> DataFrame:
    return sessions_from_events(ordered_events(lines))


def unclosed_connections(lines: DataFrame) -> DataFrame:
    return unclosed_from_events(ordered_events(lines))


def all_connections(lines: DataFrame) -> DataFrame:
    """Closed sessions and live connections together; the latter have no ``finished_time``."""
    return _all_sessions(ordered_events(lines)).where("started_time IS NOT NULL").select(*SESSION_COLUMNS)
