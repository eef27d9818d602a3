"""Misspelt visitor names against all pairs, and the six reports run together."""

from __future__ import annotations

import os
import zipfile
from itertools import combinations

import pytest
from conftest import tables
from pyspark.sql import functions as F

from visitlog.cli import main
from visitlog.operators.visits import parse_visits
from visitlog.plans import people
from visitlog.plans.all_reports import run_all_reports, store_all_reports
from visitlog.plans.releases import staged_records
from visitlog.plans.reports import REPORTS, report_result
from visitlog.sources.tables import archives, log_lines

# Names made up for the test: one edit apart, two edits, swapped letters, blanks, initials, letters beyond 16 bits.
NAMES = [
    ("Doe", "Ann", "B"), ("doe ", "ann", ""), ("Do", "Ann", "B"), ("Dow", "Ann", "B"), ("Deo", "Ann", "B"), ("Doe", "Ann", "C"),
    ("", "Ann", "B"), ("D", "Ann", "B"), ("Doee", "Ann", "B"), ("Doe", "An", "B"), ("Doe", "Anna", "B"), ("Doe", "nAn", "B"),
    ("D𝒳e", "Ann", "B"), ("Aab", "x", "y"), ("Ab", "x", "y"), ("Aaab", "x", "y"), ("Doe", "Ann", "B"), ("L" * 500, "x", "y"), ("L" * 501, "x", "y"),
]


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


def alike(a: tuple, b: tuple) -> bool:
    differ = [i for i in range(3) if a[i] != b[i]]
    return len(differ) == 1 and (one_edit(a[differ[0]], b[differ[0]]) if differ[0] < 2 else "" in (a[2], b[2]))


def test_likely_same_visitors_equal_all_pairs(spark, workdir):
    lines = [("a.csv", 0, "header", None), *[("a.csv", i + 1, ",".join([*name, "x"]), None) for i, name in enumerate(NAMES)]]
    spark.createDataFrame(lines, "file_name string, line_no int, line string, landed_at timestamp").write.parquet(f"{workdir}/log_lines.parquet")
    counts = {}
    for name in NAMES:
        key = tuple(part.strip(" ").lower() for part in name)
        counts[key] = counts.get(key, 0) + 1
    want = []
    for pair in combinations(counts, 2):
        if alike(*pair):
            a, b = sorted(pair, key=lambda name: (-counts[name], name))
            want.append((*a, counts[a], *b, counts[b]))
    assert len(want) > 10
    assert sorted(map(tuple, people.likely_same_visitors(spark, workdir).collect())) == sorted(want)


def test_names_are_shuffled_once_per_part(spark):
    """Both sides of the join are the same rows; parts that are null or empty match as little as before."""
    parts = [("doe", "ann", "b"), ("dooe", "ann", "b"), ("dae", "ann", "b"), ("", "ann", "b"), ("d", "ann", "b"), ("doe", None, "b"), ("doee", None, "b"), (None, "ann", "b"), ("edo", "ann", "b")]
    names = spark.createDataFrame(parts, "last string, first string, mid string").select("*", F.struct(F.lit(-1).alias("less"), "last", "first", "mid").alias("name"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pairs = people.one_typo_apart(names, "last")
        found = sorted(tuple(sorted((r.a["last"], r.b["last"]))) for r in pairs.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert found == [("", "d"), ("dae", "doe"), ("doe", "dooe")]
    plan = pairs._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("Generate posexplode") == 1 and "ReusedExchange" in plan


def test_related_hosts_share_out_a_visitor_of_all_hosts(spark, workdir, monkeypatch):
    """One blank visitor name met every host, others a few; some rows come twice, some hold nulls."""
    met = {(f"v{v}", f"h{h:02}") for v in range(12) for h in range(40) if (v * h) % 7 == 1} | {("", f"h{h:02}") for h in range(40)}
    lines = [("a.csv", 0, "header", None), ("a.csv", None, "x", None), ("a.csv", 1, None, None), ("a.csv", 2, "", None)]
    lines += [("a.csv", at + 3, f"{visitor}{',' * 19}{host},x", None) for at, (visitor, host) in enumerate([*sorted(met), *sorted(met)[:9]])]
    spark.createDataFrame(lines, "file_name string, line_no int, line string, landed_at timestamp").write.parquet(f"{workdir}/log_lines.parquet")
    visitors = {}
    for visitor, host in met:
        visitors.setdefault(f"{host}_x", set()).add(visitor)
    want = []
    for host, own in visitors.items():
        others = [(-len(own & theirs) / len(own | theirs), other, len(own & theirs)) for other, theirs in visitors.items() if other != host and own & theirs]
        want += [(host, other, n, -less) for less, other, n in sorted(others)[:10]]

    for name, value in (("LINKS_PER_TASK", 20), ("PAIRS_PER_TASK", 100), ("MANY_HOSTS", 5)):
        monkeypatch.setattr(people, name, value)
    assert sorted(map(tuple, people.related_hosts(spark, workdir).collect())) == sorted(want)
    links = spark.createDataFrame([("", host) for host in range(40)], "visitor string, host bigint")
    pairs = people.hosts_that_met(links).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in pairs) == 780 and max(r["count"] for r in pairs) < 780 / 2


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reports_together_equal_reports_alone(spark, scale):
    where = tables(scale)
    got = {(r.report, r.key): r.n for r in run_all_reports(spark, where).collect()}
    visits = parse_visits(staged_records(log_lines(spark, where), archives(spark, where)).select("line")).cache()
    assert got == {(name, r.key): r.n for name in REPORTS for r in report_result(visits, name).collect()}


def test_a_tab_in_a_key_leaves_nothing_behind(spark, workdir):
    with pytest.raises(ValueError):
        store_all_reports(spark.createDataFrame([("a\tb,c,d",)], "line string"), f"{workdir}/counts", f"{workdir}/out")
    assert os.listdir(workdir) == []


def test_command_line_reads_text_and_archives(spark, workdir, capsys):
    os.mkdir(f"{workdir}/in")
    with open(f"{workdir}/in/a.csv", "w") as out:
        out.write("header\nDoe,Ann,B\nDoe,Ann,B\n")
    with zipfile.ZipFile(f"{workdir}/in/b.zip", "w") as out:
        out.writestr("b.csv", "header\r\nDoe,Ann,B\r\nRoe,Jim,C\r\n")
    command = ["AllReports", "--counts", f"{workdir}/counts", f"{workdir}/in", f"{workdir}/out"]
    assert main(command) == 0
    assert capsys.readouterr().out.splitlines() == ["visitor\troe_jim_c\t1", "visitor\tdoe_ann_b\t3"]
    assert os.path.isdir(f"{workdir}/counts/report=visitor")
    assert main(command) == 1  # the folders exist
    assert main(["AllReports", f"{workdir}/in", f"{workdir}/out2"]) == 2
