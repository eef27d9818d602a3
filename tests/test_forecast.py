"""The seasonal-trend forecast on series whose continuation is known."""

from __future__ import annotations

import pytest
from conftest import tables

from visitlog.operators.series import seasonal_trend_forecast
from visitlog.plans import activity

SEASON = [5, -3, 0, 2, 8, -6, 1, -1, 4, -4, -2, -4]  # sums to 0 over a year


def series_frame(spark, months):
    # made-up monthly counts: exact linear trend plus a fixed seasonal pattern
    rows = []
    for idx in range(24000, 24000 + months):
        rows.append((idx, idx // 12, idx % 12 + 1, 100 + 2 * (idx - 24000) + SEASON[idx % 12]))
    return spark.createDataFrame(rows, "idx long, year int, month int, n bigint")


def test_recovers_trend_and_season(spark):
    months = 48
    got = seasonal_trend_forecast(series_frame(spark, months), 12).orderBy("year", "month").collect()
    assert len(got) == 12
    for step, row in enumerate(got):
        idx = 24000 + months + step
        assert (row.year, row.month) == (idx // 12, idx % 12 + 1)
        assert row.n_forecast == pytest.approx(100 + 2 * (idx - 24000) + SEASON[idx % 12], abs=1e-6)


def test_held_out_year_on_real_series(spark):
    series = activity.monthly_series(spark, tables("sf0.01"))
    rows = sorted((r.year, r.month, r.n) for r in series.collect())
    nonzero = [r for r in rows if r[2] > 0]
    assert len(nonzero) >= 24
    forecast = activity.forecast_monthly_visits(spark, tables("sf0.01")).collect()
    assert len(forecast) == 12 and all(r.n_forecast >= 0 for r in forecast)
    last = rows[-1]
    first_next = (last[0] + (last[1] == 12), last[1] % 12 + 1)
    assert min((r.year, r.month) for r in forecast) == first_next
