"""The visit table: seven named columns and the record width.

``parse_visits`` splits each record once and projects the fields the reports
use.  A column is NULL exactly when its position is at or beyond the record's
width; an empty field inside the record is ``''``.  Spaces and case are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlog.functions import keys as K
from visitlog.functions.fields import VISIT_COLUMNS, field, split_fields, trimmed_record

VISIT_NAMES = list(VISIT_COLUMNS)


def fence(df: DataFrame, derived: list[str], keep: list[str] | None = None) -> DataFrame:
    """Compute ``derived`` columns exactly once per row.

    Catalyst pushes a filter below the projection that defines the columns it
    tests, copying their defining expressions into the filter; an expensive
    expression (a full split, a regular expression) then runs once in the
    filter and again in the projection.  Passing the derived columns through
    a one-element ``inline`` generator ends that: filters on them stay above
    the generator, while filters on the ``keep`` columns still reach the scan.
    """
    keep = [c for c in df.columns if c not in derived] if keep is None else keep
    return df.select(*keep, F.inline(F.array(F.struct(*derived))))


def parse_visits(records: DataFrame, line: str = "line", keep: tuple[str, ...] | None = None) -> DataFrame:
    """Record lines to visits: ``keep`` columns, the seven fields, ``n_fields``.

    ``keep`` defaults to every input column except the line itself.  Each
    line is split once; width guards and key expressions applied later never
    repeat the split (see :func:`fence`).
    """
    if keep is None:
        keep = tuple(c for c in records.columns if c != line)
    split = records.select(*keep, split_fields(line).alias("_fields"), (trimmed_record(line) == "").alias("_blank"))
    fenced = fence(split, ["_fields", "_blank"], keep=list(keep))
    fields = F.col("_fields")
    width = F.when(F.col("_blank"), F.lit(0)).otherwise(F.size(fields)).cast("int")
    named = [F.when(width > i, field(fields, i)).alias(name) for name, i in VISIT_COLUMNS.items()]
    return fenced.select(*keep, *named, width.alias("n_fields"))


def filter_min_fields(visits: DataFrame, width: int) -> DataFrame:
    """Keep records of at least ``width`` fields; shorter ones reach no report."""
    return visits.where(F.col("n_fields") >= width)


def filter_visitee(visits: DataFrame, first_name: str = "POTUS") -> DataFrame:
    """Keep records whose host first name equals ``first_name`` exactly.

    Case-sensitive and untrimmed; the host last name is not consulted.
    """
    return visits.where(F.col("visitee_first") == first_name)


def with_visitor_key(visits: DataFrame) -> DataFrame:
    """Add ``key``: the visitor's ``last_first_mid``, case-folded."""
    return visits.withColumn("key", K.visitor_key())


def with_visitee_key(visits: DataFrame) -> DataFrame:
    """Add ``key``: the host's ``last_first``, case-folded."""
    return visits.withColumn("key", K.visitee_key())


def with_pair_key(visits: DataFrame) -> DataFrame:
    """Add ``key``: visitor key, ``_&&_``, host key (a directed pair)."""
    return visits.withColumn("key", K.pair_key())


def with_location_key(visits: DataFrame) -> DataFrame:
    """Add ``key``: the meeting location as written, case-folded."""
    return visits.withColumn("key", K.location_key())


def with_month_key(visits: DataFrame) -> DataFrame:
    """Add ``key``: the appointment's ``month-year`` label or ``NULL-NULL``."""
    return visits.withColumn("key", K.month_label())


def fold_key_case(df: DataFrame, key: str = "key") -> DataFrame:
    """Lower-case a key column (full Unicode mapping, no trimming)."""
    return df.withColumn(key, F.lower(F.col(key)))
