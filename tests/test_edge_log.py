"""Hand-derived results on the made-up edge-case log (independent of any SQL)."""

from __future__ import annotations

import os

import pytest
from edge_log import EXPECTED, SCHEMA, log_rows
from pyspark.sql import functions as F

from visitlog.operators.visits import parse_visits
from visitlog.plans.releases import run_report, write_release_files
from visitlog.plans.reports import REPORTS, report_counts, report_result, store_report, visits_of
from visitlog.sources import storage
from visitlog.sources.lines import all_lines, count_records, scan_lines, scan_logs, record_lines


@pytest.fixture(scope="module")
def log(spark):
    return spark.createDataFrame(log_rows(), SCHEMA)


def as_dict(df):
    return {r.key: r.n for r in df.collect()}


@pytest.mark.parametrize("report", list(EXPECTED))
def test_reports_match_hand_derived_counts(log, report):
    assert as_dict(report_result(visits_of(log), report)) == EXPECTED[report]


def test_line_sources(log):
    assert all_lines(log).count() == 18
    assert record_lines(log).count() == 15
    assert count_records(log).first().n == 16
    assert all_lines(log).where(F.col("line").endswith("\r")).count() == 0


def test_visit_columns_follow_width(log):
    visits = {(r.file_name, r.line_no): r for r in visits_of(log).collect()}
    short = visits[("a.csv", 9)]  # "Poe,Al," has width 2
    assert (short.visitor_last, short.visitor_first, short.visitor_mid, short.n_fields) == ("Poe", "Al", None, 2)
    commas = visits[("a.csv", 10)]  # ",,," has width 0
    assert commas.n_fields == 0 and commas.visitor_last is None
    quoted = visits[("b.csv", 3)]
    assert quoted.visitor_last == '"Fox' and quoted.visitee_first == "POTUS" and quoted.location == "Kim"
    assert visits[("a.csv", 7)].n_fields == 20


def test_stored_ranking_is_ascending(spark, log, workdir):
    out = os.path.join(workdir, "ranking")
    rows = store_report(spark, visits_of(log), "visitor", out, os.path.join(workdir, "counts"))
    assert {r.key: r.n for r in rows.collect()} == EXPECTED["visitor"]
    text = "".join(open(os.path.join(out, f)).read() for f in sorted(os.listdir(out)) if f.startswith("part-"))
    lines = text.splitlines()
    assert lines[-1] == "doe_jan_a\t4"
    counts = [int(x.split("\t")[1]) for x in lines]
    assert counts == sorted(counts)
    with pytest.raises(FileExistsError):
        store_report(spark, visits_of(log), "visitor", out)


def test_monthly_output_is_sorted_within_files(spark, log, workdir):
    out = os.path.join(workdir, "monthly")
    store_report(spark, visits_of(log), "month", out)
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert 1 <= len(parts) <= 3
    seen = {}
    for p in parts:
        keys = [ln.split("\t")[0] for ln in open(os.path.join(out, p), encoding="utf-8").read().splitlines()]
        assert keys == sorted(keys, key=lambda k: k.encode("utf-8"))
        seen.update({k: 1 for k in keys})
    assert set(seen) == set(EXPECTED["month"])


def test_text_files_give_the_same_reports(spark, log, workdir):
    folder = os.path.join(workdir, "files")
    summary = {r.file_name: (r.n_lines, r.n_bytes) for r in write_release_files(log, folder).collect()}
    assert sorted(f for f in os.listdir(folder) if not f.startswith(".")) == ["a.csv", "b.csv"]
    for name, (n_lines, n_bytes) in summary.items():
        data = open(os.path.join(folder, name), "rb").read()
        assert len(data) == n_bytes and data.count(b"\n") == n_lines
    assert open(os.path.join(folder, "b.csv"), "rb").read().endswith(b"\r\n")
    assert scan_lines(spark, folder).count() == 18
    assert record_lines(log).select("file_name", "line").exceptAll(scan_logs(spark, folder)).count() == 0
    assert scan_logs(spark, folder).count() == 15
    for report, expected in EXPECTED.items():
        visits = parse_visits(scan_logs(spark, folder).select("line"))
        assert as_dict(report_result(visits, report)) == expected


def test_run_report_from_folders(spark, log, workdir):
    folder = os.path.join(workdir, "in")
    write_release_files(log, folder)
    got = run_report(spark, "Top10", "2", [folder], os.path.join(workdir, "out"), os.path.join(workdir, "tmp"))
    assert as_dict(got) == EXPECTED["pair"]
    got = run_report(spark, "MonthlyDist", "1", folder, os.path.join(workdir, "out2"))
    assert as_dict(got) == EXPECTED["month_potus"]


@pytest.mark.parametrize("app,sel", [("Top10", "4"), ("MonthlyDist", "2"), ("MonthlyDist", "3"), ("Other", "0")])
def test_run_report_rejects_unknown_selectors_before_reading(spark, workdir, app, sel):
    missing = os.path.join(workdir, "no-such-input")
    out = os.path.join(workdir, "out")
    with pytest.raises(ValueError):
        run_report(spark, app, sel, [missing], out)
    assert not os.path.exists(out)


def test_each_record_is_split_once(log):
    plan = visits_of(log).where(F.col("n_fields") >= 21).select(REPORTS["visitee"].key().alias("k"))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert text.count("split(") == 1
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_counts_partition_independent(log):
    one = as_dict(report_counts(visits_of(log.coalesce(1)), "pair"))
    many = as_dict(report_counts(visits_of(log.repartition(7)), "pair"))
    assert one == many


def test_storage_round_trip(spark, workdir):
    # made-up keys: empty, padded, quoted, with a double dash, and a count beyond 32 bits
    rows = [("", 1), (" a ", 2), ('"q', 3), ("a--b", 4), ("big", 3000000000)]
    df = spark.createDataFrame(rows, "key string, n bigint")
    path = os.path.join(workdir, "counts")
    storage.write_key_count_text(df, path)
    assert sorted(storage.read_key_count_text(spark, path).collect()) == sorted(df.collect())
    with pytest.raises(Exception):
        storage.write_key_count_text(df, path)
    tabbed = spark.createDataFrame([("a\tb", 5)], "key string, n bigint")
    with pytest.raises(ValueError):
        storage.write_key_count_text(tabbed, os.path.join(workdir, "tabbed"))
    assert not os.path.exists(os.path.join(workdir, "tabbed"))


def test_strict_count_reader(spark, workdir):
    # made-up stored count lines, one damaged
    good = os.path.join(workdir, "good")
    os.makedirs(good)
    with open(os.path.join(good, "part-00000"), "w", encoding="utf-8") as fh:
        fh.write("\t17\n a \t2\nbig\t3000000000\n")
    got = sorted((r.key, r.n) for r in storage.read_counts(spark, good).collect())
    assert got == [("", 17), (" a ", 2), ("big", 3000000000)]
    bad = os.path.join(workdir, "bad")
    os.makedirs(bad)
    with open(os.path.join(bad, "part-00000"), "w", encoding="utf-8") as fh:
        fh.write("a\tb\t5\n")
    with pytest.raises(ValueError):
        storage.read_counts(spark, bad)


def test_zip_files_and_union(spark, workdir):
    import zipfile

    from edge_log import A_ROWS, B_ROWS, HEADER, expand

    from visitlog.plans.releases import scan_zip_logs
    from visitlog.sources.lines import union_logs

    folder = os.path.join(workdir, "zips")
    os.makedirs(folder)
    with zipfile.ZipFile(os.path.join(folder, "one.zip"), "w") as zf:
        zf.writestr("a.csv", "\n".join(expand(r) for r in [HEADER, *A_ROWS]) + "\n")
        zf.writestr("__MACOSX/._a.csv", "junk")
    with zipfile.ZipFile(os.path.join(folder, "two.zip"), "w") as zf:
        zf.writestr("b.csv", "\r\n".join(expand(r) for r in [HEADER, *B_ROWS]) + "\r\n")
    zipped = scan_zip_logs(spark, folder)
    assert zipped.count() == 16 and zipped.where("line = ''").count() == 1
    both = union_logs(zipped.select("line"), zipped.select("line"))
    assert {r.key: r.n for r in report_result(parse_visits(both), "month").collect()} == {
        k: 2 * v for k, v in EXPECTED["month"].items()
    }


def test_tab_in_key_writes_nothing(spark, workdir):
    # made-up record whose visitor name holds a tab
    rows = [("t.csv", 0, "H", None), ("t.csv", 1, "Do\te,Jan,A", None)]
    log = spark.createDataFrame(rows, SCHEMA)
    out, counts = os.path.join(workdir, "out"), os.path.join(workdir, "counts")
    with pytest.raises(ValueError):
        store_report(spark, visits_of(log), "visitor", out, counts)
    assert not os.path.exists(out) and not os.path.exists(counts)


def test_reader_drops_exactly_one_line_of_each_file(spark, workdir):
    # made-up hostile lines: quotes, NUL, lone CR, tabs, spaces, backslashes, comment marks, control characters
    body = ['"Fox, Jr",Lou,C', "\x00lead,a,b", "mid\rcr,a,b", "tab\there,a", "  lead,trail  ", "\\back\\,x",
            "#c,a", '"open,a', 'a"b"c,d', "", "   ", ",,,", "é,ß,İ", "a\x01b,e", "last,line\r"]
    folder = os.path.join(workdir, "hostile")
    os.makedirs(folder)
    for name, first in (("f.csv", "HEADER"), ("blank.csv", "")):
        with open(os.path.join(folder, name), "w", newline="", encoding="utf-8") as fh:
            fh.write("\n".join([first, *body]) + "\n")
    want = sorted(2 * [x.removesuffix("\r") for x in body if x])
    assert sorted(r.line for r in scan_logs(spark, folder).collect()) == want


def test_report_keeps_all_records_after_a_blank_first_line(spark, workdir):
    from visitlog.plans.releases import run_report

    folder = os.path.join(workdir, "blank-first")
    os.makedirs(folder)
    with open(os.path.join(folder, "f.csv"), "w", encoding="utf-8") as fh:  # made-up records
        fh.write("\nfox,lou,c\nelk,amy,b\n")
    rows = run_report(spark, "Top10", "0", folder, os.path.join(workdir, "blank-out")).collect()
    assert {r.key for r in rows} == {"fox_lou_c", "elk_amy_b"}
    assert sorted(x for x in os.listdir(workdir) if x.startswith("blank-out")) == ["blank-out"]


def test_key_operators(log):
    from visitlog.operators import visits as V

    v = V.filter_min_fields(visits_of(log), 21)
    pairs = {r.key for r in V.with_pair_key(v).collect()}
    assert pairs == set(EXPECTED["pair"])
    assert {r.key for r in V.with_visitee_key(v).collect()} == set(EXPECTED["visitee"])
    raw = v.withColumn("key", F.concat_ws("_", "visitor_last", "visitor_first", "visitor_mid"))
    assert {r.key for r in V.fold_key_case(raw).collect()} == {r.key for r in V.with_visitor_key(v).collect()}
    months = {r.key for r in V.with_month_key(V.filter_min_fields(visits_of(log), 12)).collect()}
    assert months == set(EXPECTED["month"])
    locs = {r.key for r in V.with_location_key(V.filter_min_fields(visits_of(log), 22)).collect()}
    assert locs == set(EXPECTED["location"]) | {""}


def test_command_line(spark, log, workdir, capsys):
    from visitlog.cli import main

    folder = os.path.join(workdir, "cli-in")
    write_release_files(log, folder)
    assert main(["Top10", "9", folder, os.path.join(workdir, "cli-bad")]) == 2
    assert not os.path.exists(os.path.join(workdir, "cli-bad"))
    assert main(["Top10", "3", folder, os.path.join(workdir, "cli-out")]) == 0
    printed = dict(line.split("\t") for line in capsys.readouterr().out.splitlines())
    assert {k: int(v) for k, v in printed.items()} == EXPECTED["location"]
    assert main(["Top10", "3", folder, os.path.join(workdir, "cli-out")]) == 1
    counts = os.path.join(workdir, "cli-counts")
    assert main(["Top10", "0", "--counts", counts, folder, os.path.join(workdir, "cli-ranked")]) == 0
    assert {r.value.split("\t")[0] for r in spark.read.text(counts).collect()} == set(EXPECTED["visitor"])


def test_count_records_in_files(spark, log, workdir):
    from visitlog.sources.lines import count_file_records

    folder = os.path.join(workdir, "count-in")
    write_release_files(log, folder)
    assert count_file_records(spark, folder).first().n == 16


def test_publish_across_file_systems_keeps_order(spark, workdir, monkeypatch):
    from visitlog.sources import storage as S

    counts = spark.createDataFrame([("b", 2), ("a", 1), ("c", 3)], "key string, n bigint")
    clean = S.stage_count_text(counts, os.path.join(workdir, "stage"), files=1)
    monkeypatch.setattr(S, "same_file_system", lambda *_: False)
    S.publish_staged(spark, clean, os.path.join(workdir, "published"))
    assert [r.key for r in S.read_key_count_text(spark, os.path.join(workdir, "published")).collect()] == ["a", "b", "c"]
    assert not os.path.exists(os.path.join(workdir, "stage"))


def test_export_keeps_awkward_file_names(spark, workdir):
    # made-up release names holding characters that partition folders escape
    names = ["a b.csv", "p%20q.csv", "x=y#z.csv"]
    rows = [(n, no, f"{n},line,{no}", None) for n in names for no in range(3)]
    folder = os.path.join(workdir, "awkward")
    write_release_files(spark.createDataFrame(rows, SCHEMA), folder)
    assert sorted(f for f in os.listdir(folder) if not f.startswith(".")) == sorted(names)
    for n in names:
        assert open(os.path.join(folder, n), encoding="utf-8").read() == "".join(f"{n},line,{no}\n" for no in range(3))
