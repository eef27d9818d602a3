"""Column expressions that turn one raw log line into positional fields.

A visitor log is comma-separated text with no quoting: a quoted value that
holds a comma (``"SMITH, JR"``) is two fields and shifts every later field
right.  Trailing empty fields are dropped before counting, so the *width* of
a record is the position of its last non-empty field plus one, and "at least
N fields" really means "some field at index N-1 or later is non-empty".

Everything here is a plain :class:`~pyspark.sql.Column` built from Spark's
native string functions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zero-based positions of the fields the reports read.
VISITOR_LAST = 0
VISITOR_FIRST = 1
VISITOR_MID = 2
APPT_START = 11
VISITEE_LAST = 19
VISITEE_FIRST = 20
LOCATION = 21

# The smallest width each report accepts (its "width guard").
WIDTH_VISITOR = 3
WIDTH_MONTH = 12
WIDTH_VISITEE = 21
WIDTH_LOCATION = 22

VISIT_COLUMNS = {
    "visitor_last": VISITOR_LAST,
    "visitor_first": VISITOR_FIRST,
    "visitor_mid": VISITOR_MID,
    "appt_start": APPT_START,
    "visitee_last": VISITEE_LAST,
    "visitee_first": VISITEE_FIRST,
    "location": LOCATION,
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_final_cr(line: Column | str) -> Column:
    """The line without one final carriage return (CRLF files keep it)."""
    line = _col(line)
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def trimmed_record(record: Column | str) -> Column:
    """The record without trailing commas, i.e. without trailing empty fields."""
    return F.rtrim(_col(record), F.lit(","))


def split_fields(record: Column | str) -> Column:
    """All fields of a record, trailing empty fields dropped (quotes mean nothing)."""
    return F.split(trimmed_record(record), ",")


def record_width(record: Column | str) -> Column:
    """Number of fields left once trailing empty ones are dropped.

    Counted as commas plus one in the comma-trimmed record, which needs no
    array; a line of only commas has width 0.  Width guards use this, so a
    filter pushed below the projection never repeats the full split.
    """
    trimmed = trimmed_record(record)
    commas = F.octet_length(trimmed) - F.octet_length(F.replace(trimmed, F.lit(","), F.lit("")))
    return F.when(trimmed == "", F.lit(0)).otherwise(commas + 1).cast("int")


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (zero-based), or NULL when the record is narrower."""
    return F.get(fields, index)
