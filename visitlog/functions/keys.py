"""Grouping keys derived from visit columns.

Keys are single strings, not tuples: the parts are joined with unescaped
separators, so (``A_B``, ``C``) and (``A``, ``B_C``) share one key.  Names are
lower-cased with Spark's ``lower``, which applies full Unicode case mapping
independent of locale (``İ`` becomes ``i`` plus U+0307, a word-final ``Σ``
becomes ``ς``), and are never trimmed: ``Doe `` and ``Doe`` stay apart.

Month labels are *matched*, never validated: the appointment start must begin
with ``M/D/YYYY`` followed by a whitespace character, and the label is the
month digits as written, a dash and the year (``3-2014``, ``03-2014`` and even
``13-2014`` are all distinct labels).  Anything else is ``NULL-NULL``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PAIR_SEPARATOR = "_&&_"
NO_MONTH = "NULL-NULL"

# Month, day and four-digit year at the very start, then one whitespace character.
DATE_PREFIX = r"^(\d{1,2})/(\d{1,2})/(\d{4})\s"
# The same prefix captured as one group: the date text without the whitespace.
DATE_TEXT = r"^(\d{1,2}/\d{1,2}/\d{4})\s"
# Date prefix, whitespace, then the start time's hour and two-digit minutes.
TIME_OF_DAY = r"^\d{1,2}/\d{1,2}/\d{4}\s+(\d{1,2}):\d{2}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def visitor_key(last="visitor_last", first="visitor_first", mid="visitor_mid") -> Column:
    """``last_first_mid`` of the visitor, lower-cased; empty parts keep their separators."""
    return F.lower(F.concat_ws("_", _col(last), _col(first), _col(mid)))


def visitee_key(last="visitee_last", first="visitee_first") -> Column:
    """``last_first`` of the person visited (the host), lower-cased."""
    return F.lower(F.concat_ws("_", _col(last), _col(first)))


def pair_key() -> Column:
    """Directed visitor-host pair: visitor key, ``_&&_``, host key."""
    return F.lower(
        F.concat_ws(
            "_",
            F.col("visitor_last"),
            F.col("visitor_first"),
            F.concat(F.col("visitor_mid"), F.lit(PAIR_SEPARATOR), F.col("visitee_last")),
            F.col("visitee_first"),
        )
    )


def location_key(location="location") -> Column:
    """The meeting location as written, lower-cased."""
    return F.lower(_col(location))


def date_text(appt_start="appt_start") -> Column:
    """The leading ``M/D/YYYY`` of an appointment start when followed by whitespace, else ''."""
    return F.regexp_extract(_col(appt_start), DATE_TEXT, 1)


def month_label(appt_start="appt_start") -> Column:
    """``month-year`` label as written in the appointment start, else ``NULL-NULL``."""
    d = date_text(appt_start)
    return F.when(d == "", F.lit(NO_MONTH)).otherwise(
        F.concat(F.substring_index(d, "/", 1), F.lit("-"), F.substring_index(d, "/", -1))
    )


def month_of_date_text(d: Column) -> Column:
    """Month number 1-12 of a :func:`date_text` value, else NULL; ``03`` and ``3`` agree."""
    m = F.when(d != "", F.substring_index(d, "/", 1).cast("int"))
    return F.when(m.between(1, 12), m)


def year_of_date_text(d: Column) -> Column:
    """Year of a :func:`date_text` value whose month is real, else NULL."""
    return F.when(month_of_date_text(d).isNotNull(), F.substring_index(d, "/", -1).cast("int"))


def date_of_date_text(d: Column) -> Column:
    """The calendar date a :func:`date_text` value names, NULL if it is not a real day."""
    parts = F.split(d, "/")
    return F.when(d != "", F.try_to_date(F.concat_ws("-", F.get(parts, 2), F.get(parts, 0), F.get(parts, 1)), "y-M-d"))


def start_hour(appt_start="appt_start") -> Column:
    """Hour 0-23 of an ``M/D/YYYY H:mm`` appointment start, else NULL."""
    h = F.regexp_extract(_col(appt_start), TIME_OF_DAY, 1)
    hour = F.when(h != "", h.cast("int"))
    return F.when(hour.between(0, 23), hour)


def utc_date(ts="landed_at") -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))
