"""Calendar months in detail: different visitors of any period, and lasting changes of a host's visits."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitlog.functions import keys as K
from visitlog.functions.fields import WIDTH_MONTH, WIDTH_VISITEE
from visitlog.operators.counting import count_by_key
from visitlog.operators.series import month_index, month_text
from visitlog.operators.visits import filter_min_fields
from visitlog.plans.activity import dated_visits
from visitlog.plans.reports import visits_of
from visitlog.sources.storage import materialize
from visitlog.sources.tables import log_lines

#: What another piece of a series must gain, in logarithms of its months.
PIECE_COST = 3


def _by_month(spark: SparkSession, tables_dir: str, width: int, **key: Column) -> DataFrame:
    """``key`` and ``idx`` (calendar month) of records wide enough whose appointment has a real month."""
    visits = filter_min_fields(visits_of(log_lines(spark, tables_dir)), width)
    return dated_visits(visits, **key).select(*key, month_index().alias("idx"))


def visitors_in_any_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of different visitors between any two months that have records.

    A visitor counts in a period once: in the first month there, which is one
    whose previous month with a visit lies before the period.  So visitors are
    reduced to counts of (previous month, month), and all periods follow from
    running sums over these; their number depends on the calendar alone.
    """
    seen = _by_month(spark, tables_dir, WIDTH_MONTH, visitor=K.visitor_key()).distinct()
    previous = F.coalesce(F.lag("idx").over(Window.partitionBy("visitor").orderBy("idx")), F.lit(-1))
    steps = materialize(count_by_key(seen.select("idx", previous.alias("previous")), ["previous", "idx"]), "month-steps")
    months = steps.agg(F.sort_array(F.collect_set("idx")).alias("months"))
    starts = months.select("months", F.explode("months").alias("start"))
    periods = starts.select("start", F.explode(F.filter("months", lambda idx: idx >= F.col("start"))).alias("idx"))
    # For each month, how many visitors had no visit since a start: counts of earlier previous months.
    points = steps.select("idx", F.col("previous").alias("at"), "n", F.lit(None).cast("int").alias("start"))
    points = points.union(periods.select("idx", F.col("start").alias("at"), F.lit(0).cast("bigint").alias("n"), "start"))
    earlier = Window.partitionBy("idx").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    fresh = points.withColumn("fresh", F.coalesce(F.sum("n").over(earlier), F.lit(0))).where("start IS NOT NULL")
    total = F.sum("fresh").over(Window.partitionBy("start").orderBy("idx"))
    return fresh.select(month_text("start").alias("from_month"), month_text("idx").alias("to_month"), total.cast("bigint").alias("n_visitors"))


def lasting_levels(months: np.ndarray, counts: np.ndarray) -> list[tuple[int, int, int]]:
    """The pieces of a monthly series that explain it best: first month, month after the last, and total.

    ``months`` are the months with a count, in order; others between them have
    none.  The pieces have the largest sum of S * ln(S / L) - PIECE_COST * ln(T)
    for total S and length L of each, and T months in all.  A tie goes to fewer
    pieces, then to earlier cuts.  Within months of equal counts a cut never
    gains more than at their ends, so only those ends are tried, and long
    gaps cost nothing.
    """
    known = dict(zip(months.tolist(), counts.tolist()))
    length = int(months[-1] - months[0]) + 1
    near = {m + step for m in known for step in (0, 1)}
    cuts = np.array(sorted(m for m in near if m in (months[0], months[-1] + 1) or known.get(m, 0) != known.get(m - 1, 0)))
    before = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(months, cuts)]
    best, pieces, chosen = [0.0], [0], [()]
    for end in range(1, len(cuts)):
        total, span = before[end] - before[:end], cuts[end] - cuts[:end]
        gain = np.where(total > 0, total * np.log(np.maximum(total, 1) / span), 0) - PIECE_COST * math.log(length)
        value = np.array(best) + gain
        top = value.max()
        ties = np.flatnonzero(value >= top - 1e-9 * max(1, abs(top)))
        start = min(ties, key=lambda i: (pieces[i], chosen[i]))
        best.append(float(value[start]))
        pieces.append(pieces[start] + 1)
        chosen.append((*chosen[start], end))
    edges = [0, *chosen[-1]]
    return [(int(cuts[a]), int(cuts[b]), int(before[b] - before[a])) for a, b in zip(edges, edges[1:])]


def host_visit_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months from which a host has lastingly more or fewer visits, with the monthly mean before and after.

    Records are counted per host and month first; a task then has one row for
    each host, no longer than the calendar.
    """
    counts = count_by_key(_by_month(spark, tables_dir, WIDTH_VISITEE, host=K.visitee_key()), ["host", "idx"])
    series = counts.groupBy("host").agg(F.sort_array(F.collect_list(F.struct("idx", "n"))).alias("series"))

    def breaks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for host, values in zip(batch.column("host").to_pylist(), batch.column("series")):
                months, counts = (x.to_numpy() for x in values.values.flatten())
                means = [(start, total / (stop - start)) for start, stop, total in lasting_levels(months, counts)]
                found += [(host, start, was, now) for (_, was), (start, now) in zip(means, means[1:])]
            columns = list(zip(*found)) or [()] * 4
            kinds = (pa.string(), pa.int32(), pa.float64(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds)], names=["host", "idx", "mean_before", "mean_after"])

    pieces = series.mapInArrow(breaks, "host string, idx int, mean_before double, mean_after double")
    return pieces.select("host", month_text().alias("month"), "mean_before", "mean_after")
