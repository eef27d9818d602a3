"""Streaming and incremental jobs: results, restarts and exactly-once."""

from __future__ import annotations

import os
import shutil

import pytest
from edge_log import EXPECTED, SCHEMA, log_rows
from pyspark.sql import functions as F

from visitlog.plans.reports import report_counts, visits_of
from visitlog.sources import versioned
from visitlog.streaming import jobs
from visitlog.streaming.incremental import apply_daily_batches, current_store


def land(spark, rows, folder, name, stamp):
    """Write one made-up release file into a landing folder as a single Parquet file."""
    tmp = folder + "-tmp-" + name
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(tmp)
    part = [p for p in os.listdir(tmp) if p.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, name + ".parquet")
    shutil.copyfile(os.path.join(tmp, part), target)
    os.utime(target, (stamp, stamp))


def split_files():
    rows = log_rows()
    return [r for r in rows if r[0] == "a.csv"], [r for r in rows if r[0] == "b.csv"]


def test_monthly_counts_survive_restart(spark, workdir):
    a, b = split_files()
    landing, ckpt, out = (os.path.join(workdir, x) for x in ("landing", "ckpt", "out"))
    land(spark, a, landing, "a", 1_000_000)
    jobs.streaming_monthly_counts(spark, landing, ckpt, out)
    first = {r.key: r.n for r in jobs.current_result(spark, out, "key string, n bigint").collect()}
    assert sum(first.values()) == 7
    land(spark, b, landing, "b", 2_000_000)
    jobs.streaming_monthly_counts(spark, landing, ckpt, out)
    jobs.streaming_monthly_counts(spark, landing, ckpt, out)  # nothing new: no double counting
    final = {r.key: r.n for r in jobs.current_result(spark, out, "key string, n bigint").collect()}
    assert final == EXPECTED["month"]


def test_visitee_ranking_keeps_full_state(spark, workdir):
    a, b = split_files()
    landing, ckpt, out = (os.path.join(workdir, x) for x in ("landing", "ckpt", "out"))
    land(spark, a, landing, "a", 1_000_000)
    jobs.streaming_visitee_ranking(spark, landing, ckpt, out, k=1)
    land(spark, b, landing, "b", 2_000_000)
    jobs.streaming_visitee_ranking(spark, landing, ckpt, out, k=1)
    got = {r.key: r.n for r in jobs.current_result(spark, out, "key string, n bigint").collect()}
    assert got == {"_potus": 5}


def test_record_ingest_appends_each_file_once(spark, workdir):
    a, b = split_files()
    landing, ckpt, out = (os.path.join(workdir, x) for x in ("landing", "ckpt", "out"))
    land(spark, a, landing, "a", 1_000_000)
    jobs.streaming_record_ingest(spark, landing, ckpt, out)
    land(spark, b, landing, "b", 2_000_000)
    jobs.streaming_record_ingest(spark, landing, ckpt, out)
    jobs.streaming_record_ingest(spark, landing, ckpt, out)
    table = jobs.read_appended(spark, out)
    assert table.count() == 15
    assert table.groupBy("file_name", "line_no").count().where("count > 1").count() == 0
    assert table.where(F.col("line").endswith("\r")).count() == 0


def test_watermark_drops_only_late_months(spark, workdir):
    rows_new = [("new.csv", 0, "H", None)] + [
        ("new.csv", i, ",".join(["v", "w", "x"] + [""] * 8 + [f"6/{i}/2015 9:00"]), None) for i in range(1, 4)
    ]
    rows_old = [("old.csv", 0, "H", None)] + [
        ("old.csv", i, ",".join(["v", "w", "x"] + [""] * 8 + [f"1/{i}/2014 9:00"]), None) for i in range(1, 3)
    ]
    landing, ckpt, out = (os.path.join(workdir, x) for x in ("landing", "ckpt", "out"))
    land(spark, rows_new, landing, "new", 1_000_000)
    jobs.windowed_monthly_visits(spark, landing, ckpt, out)
    land(spark, rows_old, landing, "old", 2_000_000)
    jobs.windowed_monthly_visits(spark, landing, ckpt, out)
    got = {r.month: r.n for r in jobs.windowed_result(spark, out).collect()}
    assert got == {"2015-06": 3}


def test_incremental_totals(spark, workdir):
    import datetime

    day1 = datetime.datetime(2014, 3, 1, 23, 30)
    rows = [(f, no, line, day1 if f == "a.csv" else None) for f, no, line, _ in log_rows()]
    log = spark.createDataFrame(rows, SCHEMA)
    store = os.path.join(workdir, "store")
    assert apply_daily_batches(spark, log, store, limit=1) == ["2014-03-01"]
    assert apply_daily_batches(spark, log, store) == ["none"]
    assert apply_daily_batches(spark, log, store) == []
    totals, applied = current_store(spark, store)
    assert {r.key: r.n for r in totals.collect()} == EXPECTED["visitor"]
    assert sorted((r.batch, r.file_name) for r in applied.collect()) == [("2014-03-01", "a.csv"), ("none", "b.csv")]
    assert len(versioned.committed(spark, store, versioned.MARKER)) == 2


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_incremental_totals_equal_full_counts(spark, scale):
    from conftest import tables

    from visitlog.streaming.incremental import incremental_visitor_totals

    where = tables(scale)
    got = {r.key: r.n for r in incremental_visitor_totals(spark, where).collect()}
    want = {r.key: r.n for r in report_counts(visits_of(spark.read.parquet(os.path.join(where, "log_lines.parquet"))), "visitor").collect()}
    assert got == want


def test_older_files_landing_later_are_read(spark, workdir):
    a, b = split_files()
    landing, ckpt, out = (os.path.join(workdir, x) for x in ("landing", "ckpt", "out"))
    land(spark, a, landing, "a", 1_700_000_000)
    jobs.streaming_monthly_counts(spark, landing, ckpt, out)
    land(spark, b, landing, "b", 1_000_000_000)  # over twenty years older
    jobs.streaming_monthly_counts(spark, landing, ckpt, out)
    got = {r.key: r.n for r in jobs.current_result(spark, out, "key string, n bigint").collect()}
    assert got == EXPECTED["month"]


def test_older_archives_landing_later_are_read(spark, workdir):
    import zipfile

    landing, ckpt, out = (os.path.join(workdir, x) for x in ("landing", "ckpt", "out"))
    os.makedirs(landing)
    for name, stamp in (("new.zip", 1_700_000_000), ("old.zip", 1_000_000_000)):
        path = os.path.join(landing, name)
        with zipfile.ZipFile(path, "w") as archive:  # made-up members
            archive.writestr(name.replace("zip", "csv"), f"header\n{name},1\n{name},2\n")
        os.utime(path, (stamp, stamp))
        jobs.streaming_archive_lines(spark, landing, ckpt, out)
    assert sorted(r.line for r in spark.read.parquet(out).collect()) == ["new.zip,1", "new.zip,2", "old.zip,1", "old.zip,2"]


def test_appointment_far_ahead_makes_no_other_record_late(spark, workdir):
    import datetime

    def file(name, appointment, landed):  # made-up records
        record = ",".join(["v", "w", "x"] + [""] * 8 + [f"{appointment} 9:00"])
        return [(name, 0, "H", landed), (name, 1, record, landed)]

    landing, ckpt, out = (os.path.join(workdir, x) for x in ("landing", "ckpt", "out"))
    landed = datetime.datetime(2014, 4, 2)
    for i, (name, appointment) in enumerate([("a", "1/5/2099"), ("b", "3/5/2014"), ("c", "3/6/2012")]):
        land(spark, file(name, appointment, landed), landing, name, 1_000_000 + i)
        jobs.windowed_monthly_visits(spark, landing, ckpt, out)
    assert {r.month: r.n for r in jobs.windowed_result(spark, out).collect()} == {"2099-01": 1, "2014-03": 1}


def test_files_of_an_applied_day_are_counted_once(spark, workdir):
    import datetime

    day = datetime.datetime(2014, 3, 1, 12)
    files = {name: [(name, 0, "H", at), (name, 1, "fox,lou,c", at)] for name, at in (("a", day), ("b", day), ("c", None), ("d", None))}
    store = os.path.join(workdir, "late-store")
    for known, days in ((["a"], ["2014-03-01"]), (["a", "b", "c"], ["2014-03-01", "none"]), (["a", "b", "c", "d"], ["none"]), (list(files), [])):
        log = spark.createDataFrame([row for name in known for row in files[name]], SCHEMA)
        assert apply_daily_batches(spark, log, store) == days
        assert [tuple(r) for r in current_store(spark, store)[0].collect()] == [("fox_lou_c", len(known))]


def test_a_small_day_does_not_rewrite_all_totals(spark, workdir):
    import datetime

    rows, want = [], {"old_0_x": 21}
    for day in range(21):  # made-up visitors: many on the first day, a returning and a new one on each later day
        landed, name = datetime.datetime(2014, 3, 1 + day), f"{day:02}.csv"
        people = range(3000) if day == 0 else [0, 3000 + day]
        want |= {f"old_{i}_x": 1 for i in people if i}
        rows += [(name, no, line, landed) for no, line in enumerate(["H", *(f"old,{i},x" for i in people)])]
    log, store = spark.createDataFrame(rows, SCHEMA), os.path.join(workdir, "store")
    assert len(apply_daily_batches(spark, log, store, limit=11)) == 11
    assert len(apply_daily_batches(spark, log, store)) == 10
    totals, applied = current_store(spark, store)
    assert sorted((r.key, r.n) for r in totals.collect()) == sorted(want.items())
    assert applied.count() == 21
    versions = [path for _, path in versioned.committed(spark, store, versioned.MARKER)]
    assert len(versions) == 21
    stored = spark.read.option("recursiveFileLookup", "true").schema("key string, n bigint").parquet(*versions)
    assert stored.where("key IS NOT NULL").count() < 4 * 3040


def test_result_versions_are_pruned_within_a_run(spark, workdir):
    from visitlog.sources import versioned

    a, b = split_files()
    landing, ckpt, out = (os.path.join(workdir, x) for x in ("landing", "ckpt", "out"))
    for i in range(5):
        land(spark, a if i % 2 == 0 else b, landing, f"f{i}", 1_000_000 + i)
    jobs.streaming_monthly_counts(spark, landing, ckpt, out, files_per_batch=1)
    kept = versioned.committed(spark, out)
    assert len(kept) == jobs.KEEP_VERSIONS
    assert [n for n, _ in kept] == [3, 4, 5]
    got = {r.key: r.n for r in jobs.current_result(spark, out, "key string, n bigint").collect()}
    assert sum(got.values()) == 3 * 7 + 2 * 5
