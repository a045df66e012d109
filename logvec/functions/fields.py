"""Splitting delimited records into typed fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field of a comma-separated record, after its leading comma: either a
# double-quoted run that may hold commas, or anything up to the next comma.
_QUOTED_FIELD = ',("[^"]*"|[^,]*)'
_INTEGER = r"^[+-]?[0-9]+\z"


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    return F.when(quoted, F.regexp_extract(field, r'(?s)^"(.*)"\z', 1)).otherwise(field)


def split_record(value: Column, fields_needed: int = -1) -> Column:
    """Split a record on commas; a double-quoted field may hold commas and loses its quotes.

    Lines without a quote take the cheap ``split``, stopping after
    ``fields_needed`` fields when given (the last element then holds the rest
    of the line, so ask for one more than the highest position read); only
    quoted lines pay for the regular expression and the unquoting.
    """
    quoted = F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), value), F.lit(_QUOTED_FIELD), F.lit(1)),
        _unquote)
    limit = fields_needed + 1 if fields_needed > 0 else -1
    return F.when(value.contains('"'), quoted).otherwise(F.split(value, ",", limit))


def delimited_field(fields: Column, position: int) -> Column:
    """Field ``position`` (0-based) of a split record; null if empty or missing."""
    return F.nullif(F.get(fields, position), F.lit(""))


def bigint_or_null(text: Column) -> Column:
    """Text as a 64-bit integer; null unless it is a whole number that fits."""
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def trim_trailing_space(text: Column) -> Column:
    """Remove trailing spaces, tabs, carriage returns and newlines."""
    return F.regexp_replace(text, r"[ \t\r\n]+\z", "")


def exact_sum(column: str | Column) -> Column:
    """Aggregate: sum of 64-bit counters that cannot overflow, as decimal(38,0)."""
    column = F.col(column) if isinstance(column, str) else column
    return F.sum(column.cast("decimal(38,0)")).cast("decimal(38,0)")


def capped(total: str | Column) -> Column:
    """An exact sum as a 64-bit integer; beyond that range, the largest one."""
    total = F.col(total) if isinstance(total, str) else total
    return F.when(total.isNotNull(), F.coalesce(total.try_cast("bigint"), F.lit(2**63 - 1)))


def safe_sum(column: str | Column) -> Column:
    """Aggregate: sum of 64-bit counters that stops at the largest value instead of failing."""
    return F.coalesce(F.try_sum(column), F.when(F.count(column) > 0, F.lit(2**63 - 1)))
