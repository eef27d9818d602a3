"""Parsed visitor logs as temporary views, for analysis in Spark SQL.

``register_views`` exposes three session-scoped views over a tables folder:

``log_records``
    record lines: ``file_name, line_no, line`` (headers and blank lines gone);
``visits``
    the visit table: the seven named fields and ``n_fields``;
``visit_keys``
    the visit table plus the report keys (``visitor_key``, ``visitee_key``,
    ``pair_key``, ``location_key``, ``month_label``), built by the same rules
    as the reports.

The views are lazy DataFrames, so a SQL query over them is planned with the
parsing steps inline and keeps every optimisation (each record is still
split once).  Remember the width guards: a report counts a record only when
``n_fields`` is at least 3 (visitors), 12 (months), 21 (hosts, pairs) or 22
(locations).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from visitlog.functions import keys as K
from visitlog.plans.reports import visits_of
from visitlog.sources.lines import record_lines
from visitlog.sources.tables import log_lines


def register_views(spark: SparkSession, tables_dir: str, prefix: str = "") -> list[str]:
    """Create or replace the temporary views; returns their names."""
    log = log_lines(spark, tables_dir)
    visits = visits_of(log)
    keyed = visits.select(
        "*",
        K.visitor_key().alias("visitor_key"),
        K.visitee_key().alias("visitee_key"),
        K.pair_key().alias("pair_key"),
        K.location_key().alias("location_key"),
        K.month_label().alias("month_label"),
    )
    views = {"log_records": record_lines(log), "visits": visits, "visit_keys": keyed}
    for name, df in views.items():
        df.createOrReplaceTempView(prefix + name)
    return [prefix + name for name in views]
