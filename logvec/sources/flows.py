"""Headerless compact flow files stored one line per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logvec.functions import bigint_or_null, parse_time, trim_trailing_space
from logvec.specs import FLOW_COLUMNS, FLOW_COUNTERS, FLOW_TIME_FORMAT, FLOW_TIMES

# Daily file naming per folder: (pattern with the month-day group, separator, year).
DATED_FOLDERS = {
    "normal": (r".*_(\d+_\d+).*", "_", 2018),
    "abnormal": (r".*_(\d+_\d+).*", "_", 2018),
    "v6": (r".*_(\d+-\d+).*", "-", 2019),
}


def flow_parts(line: Column) -> Column:
    """A line split on every comma after trailing white space is removed."""
    return F.split(trim_trailing_space(line), ",")


def parse_flow_fields(parts: Column) -> list[Column]:
    """The 15 typed flow columns from a split line."""
    cols = []
    for i, name in enumerate(FLOW_COLUMNS):
        text = F.nullif(F.get(parts, i), F.lit(""))
        if name in FLOW_TIMES:
            text = parse_time(text, FLOW_TIME_FORMAT)
        elif name in FLOW_COUNTERS:
            text = bigint_or_null(text)
        cols.append(text.alias(name))
    return cols


def flow_csv_scan(lines: DataFrame, carry: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Typed flow records, one per line with at least 15 comma-separated fields.

    Trailing spaces, tabs and carriage returns are dropped first; extra fields
    are ignored; times are ``yyyy/MM/dd HH:mm:ss`` UTC or null; counters are
    bigint or null; empty text is null; ``occurance`` is 1. A header line
    gives a row of nulls, and repeated lines give separate rows. The line is
    split once and every field read from that array.
    """
    return (lines.select(*carry, flow_parts(F.col("line")).alias("_parts"))
            .where(F.size("_parts") >= len(FLOW_COLUMNS))
            .select(*carry, *parse_flow_fields(F.col("_parts")), F.lit(1).alias("occurance")))


def file_folder(file_name: Column) -> Column:
    return F.substring_index(file_name, "/", 1)


def in_folders(file_name: Column, folders: tuple[str, ...]) -> Column:
    """True for files whose folder (text before the first ``/``) is one of ``folders``.

    Written as prefix and equality tests, which reach the Parquet reader and
    let it skip row groups of other folders.
    """
    test = F.lit(False)
    for folder in folders:
        test = test | file_name.startswith(folder + "/") | (file_name == folder)
    return test


def file_day(file_name: Column, folders: dict = DATED_FOLDERS) -> Column:
    """Date of a flow file from its name, with the folder's fixed year; null if undated."""
    folder = file_folder(file_name)
    name = F.substring_index(file_name, "/", -1)
    day = F.lit(None).cast("date")
    for key, (pattern, sep, year) in folders.items():
        month_day = F.regexp_extract(name, "^" + pattern, 1)
        text = F.concat(F.lit(f"{year}-"), F.regexp_replace(month_day, sep, "-"))
        parsed = F.to_date(F.try_to_timestamp(text, F.lit("yyyy-M-d")))
        day = F.when(folder == key, F.when(month_day != "", parsed)).otherwise(day)
    return day


def dated_file_scan(lines: DataFrame) -> DataFrame:
    """One row per file: folder, date from the name (null when undated) and line count."""
    return (lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("line_count"))
            .select("file_name", file_folder(F.col("file_name")).alias("folder"),
                    file_day(F.col("file_name")).alias("day"),
                    file_day(F.col("file_name")).isNotNull().alias("dated"),
                    "line_count"))


def dated_files(lines: DataFrame, folders: tuple[str, ...]) -> DataFrame:
    """The dated files of ``folders``: one small row per file with its day.

    Built in one pass over the file names (partial aggregation keeps only the
    distinct names per task). Callers that use it several times may cache it, and then release it.
    """
    return (lines.where(in_folders(F.col("file_name"), folders))
            .select("file_name").distinct()
            .select("file_name", file_folder(F.col("file_name")).alias("folder"),
                    file_day(F.col("file_name")).alias("day"))
            .where(F.col("day").isNotNull()))


def file_days(files: DataFrame) -> list:
    """Distinct days of a dated file table (one per calendar day, so few)."""
    return [r.day for r in files.select("day").distinct().orderBy("day").collect()]


def dated_flows(lines: DataFrame, folders: tuple[str, ...],
                files: DataFrame | None = None) -> DataFrame:
    """Flow records of the dated files in ``folders``, with ``folder`` and file ``day``.

    File names are dated once per distinct file (a small table) rather than once per line, and files of the
    same folder and day simply merge.
    """
    files = dated_files(lines, folders) if files is None else files
    selected = lines.where(in_folders(F.col("file_name"), folders))
    return flow_csv_scan(selected).join(files, "file_name", "inner")
