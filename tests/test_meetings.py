"""Jobs on meetings, periods and clean releases against plain Python over the same lines."""

from __future__ import annotations

import datetime
import io
import itertools
import math
import os
import re
import unicodedata
import zipfile
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from conftest import tables
from pyspark.sql import DataFrameWriter

from visitlog.plans import appointments, clean, network, periods, topics

UTC = datetime.timezone.utc


def stored(where, name):
    return pq.read_table(os.path.join(where, f"{name}.parquet")).to_pylist()


def split_at_commas(line):
    """Fields at commas with an even number of quotes before them, quotes removed."""
    fields, inside = [""], False
    for letter in line:
        if letter == '"':
            inside = not inside
        elif letter == "," and not inside:
            fields.append("")
        else:
            fields[-1] += letter
    return fields


def moment(text):
    if re.fullmatch(r"\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}", text, re.ASCII):
        month, day, year, hour, minute = map(int, re.split("[/ :]", text))
        try:
            return datetime.datetime(year, month, day, hour, minute, tzinfo=UTC)
        except ValueError:
            return None


def month_of(text):
    match = re.match(r"(\d{1,2})/\d{1,2}/(\d{4})\s", text, re.ASCII)
    if match and 1 <= int(match[1]) <= 12:
        return int(match[2]) * 12 + int(match[1]) - 1


def label(month):
    return f"{month // 12:04d}-{month % 12 + 1:02d}"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def log(request):
    where = tables(request.param)
    lines = [row["line"].removesuffix("\r") for row in stored(where, "log_lines") if row["line_no"] > 0]
    records = [line.rstrip(",").split(",") for line in lines]
    return where, lines, [(f, "_".join(f[:3]).lower(), "_".join(f[19:21]).lower()) for f in records if len(f) >= 21]


def test_companions(spark, log):
    where, _, records = log
    came = defaultdict(set)
    for f, visitor, host in records:
        if moment(f[11]):
            came[host, moment(f[11])].add(visitor)
    shared = defaultdict(Counter)
    for people in came.values():
        for a, b in itertools.permutations(people, 2):
            shared[a][b] += 1
    want = {(a, b, n) for a, others in shared.items() for b, n in sorted(others.items(), key=lambda x: (-x[1], x[0]))[:10]}
    assert {tuple(r) for r in appointments.visitor_companions(spark, where).collect()} == want


def test_large_parties_keep_their_closest_companions(spark, workdir):
    # made-up visits: one party of 40, of whom some meet again
    parties = [range(40), [3, 9, 27], [3, 9], [5, 39], range(20, 33)]
    rows = [f"v{i:02d}{',' * 11}1/{day + 1}/2014 9:00{',' * 8}Host,X" for day, party in enumerate(parties) for i in party]
    rows = [("a.csv", i, row, None) for i, row in enumerate(["header", *rows])]
    spark.createDataFrame(rows, "file_name string, line_no int, line string, landed_at timestamp").write.parquet(f"{workdir}/log_lines.parquet")
    shared = defaultdict(Counter)
    for party in parties:
        for a, b in itertools.permutations([f"v{i:02d}__" for i in party], 2):
            shared[a][b] += 1
    want = {(a, b, n) for a, others in shared.items() for b, n in sorted(others.items(), key=lambda x: (-x[1], x[0]))[:10]}
    assert {tuple(r) for r in appointments.visitor_companions(spark, workdir).collect()} == want


def test_hosts_before_potus(spark, log):
    where, _, records = log
    first, seen = {}, {}
    for f, visitor, host in records:
        at = moment(f[11])
        if at:
            key, into = (visitor, first) if f[20] == "POTUS" else ((visitor, host), seen)
            into[key] = min(at, into.get(key, at))
    want = defaultdict(lambda: [0, 0])
    for (visitor, host), at in seen.items():
        want[host][0] += 1
        want[host][1] += visitor in first and at < first[visitor]
    assert {r.host: [r.n_visitors, r.n_before] for r in appointments.hosts_before_potus(spark, where).collect()} == want


def test_double_bookings(spark, log):
    where, lines, _ = log
    booked = defaultdict(set)
    for line in lines:
        f = split_at_commas(line)
        if len(f) > 21 and f[13] == "" and f[21] and moment(f[11]) and moment(f[12]) and moment(f[12]) > moment(f[11]):
            booked["_".join(f[19:21]).lower()].add((moment(f[11]), moment(f[12]), f[21].lower()))
    want = set()
    for host, spans in booked.items():
        edges, clash = sorted({x for span in spans for x in span[:2]}), None
        for since, until in itertools.pairwise([*edges, edges[-1]]):
            places = {place for a, b, place in spans if a <= since < b}
            if len(places) > 1:
                clash = (clash[0], clash[1] | places) if clash else (since, places)
            elif clash:
                want.add((host, clash[0], since, len(clash[1])))
                clash = None
    found = appointments.double_booked_hosts(spark, where).collect()
    assert {(r.host, r.clash_from.astimezone(UTC), r.clash_until.astimezone(UTC), r.n_places) for r in found} == want and len(found) == len(want)


def test_visitors_in_any_period(spark, log):
    where, lines, _ = log
    months = defaultdict(set)
    for f in (line.rstrip(",").split(",") for line in lines):
        if len(f) >= 12 and month_of(f[11]) is not None:
            months[month_of(f[11])].add("_".join(f[:3]).lower())
    want = {}
    for start in months:
        people = set()
        for month in sorted(m for m in months if m >= start):
            people |= months[month]
            want[label(start), label(month)] = len(people)
    assert {(r.from_month, r.to_month): r.n_visitors for r in periods.visitors_in_any_period(spark, where).collect()} == want


def best_pieces(series):
    """Pieces found by trying every cut of a series."""
    total, best = np.concatenate([[0], np.cumsum(series)]), [(0.0, 0, ())]
    for end in range(1, len(series) + 1):
        options = []
        for start, (value, pieces, cuts) in enumerate(best):
            s, length = total[end] - total[start], end - start
            options.append((round(value + (s * math.log(s / length) if s else 0) - 3 * math.log(len(series)), 9), -pieces - 1, tuple(-x for x in cuts) + (-end,), s / length))
        value, pieces, cuts, _ = max(options, key=lambda x: x[:3])
        best.append((value, -pieces, tuple(-x for x in cuts)))
    edges = [0, *best[-1][2]]
    return [(a, (total[b] - total[a]) / (b - a)) for a, b in zip(edges, edges[1:])]


def test_breaks_in_made_up_series():
    random = np.random.default_rng(2)
    cases = [[5] * 20, [1], [0, 0, 9], [30] * 10 + [2] * 10, [4, 0] * 9, *(random.poisson(np.repeat(random.integers(0, 12, 4), 6)) for _ in range(40))]
    for series in map(np.array, cases):
        series = np.trim_zeros(series)
        if len(series):
            at = np.flatnonzero(series)
            found = [(start - 100, total / (stop - start)) for start, stop, total in periods.lasting_levels(at + 100, series[at])]
            want = best_pieces(series)
            assert [x[0] for x in found] == [x[0] for x in want] and [x[1] for x in found] == pytest.approx([x[1] for x in want])


def test_breaks_of_hosts(spark, log):
    where, _, records = log
    counts = defaultdict(Counter)
    for f, _, host in records:
        if month_of(f[11]) is not None:
            counts[host][month_of(f[11])] += 1
    found = defaultdict(list)
    for r in sorted(periods.host_visit_breaks(spark, where).collect()):
        found[r.host].append((r.month, r.mean_before, r.mean_after))
    for host, months in counts.items():
        first = min(months)
        if max(months) - first < 200:  # longer ones take too long this way
            pieces = best_pieces(np.array([months[m] for m in range(first, max(months) + 1)]))
            want = [(label(first + start), before, now) for (_, before), (start, now) in zip(pieces, pieces[1:])]
            assert [x[0] for x in found[host]] == [x[0] for x in want]
            assert [y for x in found[host] for y in x[1:]] == pytest.approx([y for x in want for y in x[1:]])


def test_topics(spark, log):
    where, lines, _ = log
    both, hosts, words, total = Counter(), Counter(), Counter(), 0
    for f in map(split_at_commas, lines):
        text = "".join(x if unicodedata.category(x)[0] in "LM" or unicodedata.category(x) == "Nd" else " " for x in f[26]) if len(f) > 26 else ""
        if own := {word.lower() for word in text.split()}:
            host = "_".join(f[19:21]).lower()
            total, hosts[host] = total + 1, hosts[host] + 1
            words.update(own)
            both.update((host, word) for word in own)
    above = defaultdict(list)
    for (host, word), n in both.items():
        if n * total > hosts[host] * words[word]:
            above[host].append((hosts[host] * words[word] - n * total, word, n))
    want = {(host, word): (n, hosts[host] * words[word] / total) for host, found in above.items() for _, word, n in sorted(found)[:10]}
    assert {(r.host, r.word): (r.n, r.expected) for r in topics.host_topics(spark, where).collect()} == want


def test_closeness_equals_a_dense_solution(spark, log):
    where, _, records = log
    links = Counter((visitor, host) for _, visitor, host in records)
    reached, visitors = {"_potus"}, set()
    while new := {v for v, h in links if h in reached} - visitors:
        visitors |= new
        reached |= {h for v, h in links if v in visitors}
    hosts = {host: i for i, host in enumerate(sorted(reached))}
    people = {visitor: i for i, visitor in enumerate(sorted(visitors))}
    weights = np.zeros((len(people), len(hosts)))
    for (visitor, host), n in links.items():
        if host in hosts:
            weights[people[visitor], hosts[host]] = n
    out, into = weights / weights.sum(axis=0), weights / weights.sum(axis=1)[:, None]
    start = np.zeros(len(hosts))
    start[hosts["_potus"]] = 0.15
    share = start.copy()
    for _ in range(150):
        share = start + 0.85 * (into.T @ (out @ share))
    lift = share / (weights.sum(axis=0) / len(records))
    found = {r.host: (r.score, r.lift) for r in network.hosts_close_to_potus(spark, where).collect()}
    assert set(found) == set(hosts) and sum(x for x, _ in found.values()) == pytest.approx(1)
    for host, i in hosts.items():
        assert found[host] == pytest.approx((share[i], lift[i]), rel=1e-6, abs=1e-12)


def test_closeness_moves_no_links_between_rounds(spark, monkeypatch):
    """With tables too large to send around, links are grouped by visitor once and not again in each round."""
    plans, store = [], network.materialize

    def watched(df, name="stage"):
        if name == "walk":
            kept = None  # indentation of the stored links, whose own plan ran once
            for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
                depth = len(line) - len(line.lstrip(" :+-"))
                if kept is None or depth <= kept:
                    kept = depth if "InMemoryRelation" in line else None
                    plans.append(line)
        return store(df, name)

    monkeypatch.setattr(network, "materialize", watched)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        links = spark.createDataFrame([(f"v{v}", f"h{h}", 1 + (v + h) % 3) for v in range(30) for h in range(v % 5 + 1)], "visitor string, host string, n long")
        found = {r.host: r.score for r in network.walk_shares(links, "h0", 0.15).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert set(found) == {f"h{h}" for h in range(5)} and sum(found.values()) == pytest.approx(1)
    assert any("hashpartitioning(host" in line for line in plans)
    assert not [line for line in plans if "hashpartitioning(visitor" in line]


def clean_records(where):
    """Records and left-over lines of all releases, file by file."""
    files, landed = defaultdict(dict), {}
    for row in stored(where, "log_lines"):
        key = ("", row["file_name"])
        files[key][row["line_no"]] = row["line"]
        landed[key] = max([x for x in (landed.get(key), row["landed_at"]) if x], default=None)
    for row in stored(where, "archives"):
        with zipfile.ZipFile(io.BytesIO(row["content"])) as archive:
            for name in archive.namelist():
                if not name.startswith("__MACOSX/") and not name.endswith("/"):
                    key = (row["archive_name"], name)
                    files[key] = dict(enumerate(archive.read(name).decode(errors="replace").removesuffix("\n").split("\n")))
                    landed[key] = row["landed_at"]
    found, left = {}, set()
    for key, lines in files.items():
        lines = {at: line.removesuffix("\r") for at, line in lines.items()}
        used = -1
        for at in sorted(lines):
            own, after = lines[at], lines.get(at + 1)
            if at == 0 or at == used:
                continue
            if len(split_at_commas(own)) != 28:
                if after is None or len(split_at_commas(after)) == 28 or len(split_at_commas(f"{own} {after}")) != 28:
                    if own:
                        left.add((*key, at, own))
                    continue
                own, used = f"{own} {after}", at + 1
            if own != lines.get(0) and own.strip(", "):
                place = (landed[key] is None, landed[key] or datetime.datetime.min.replace(tzinfo=UTC), *key, at)
                found[own] = min(place, found.get(own, place))
    return {(*place[2:], line) for line, place in found.items()}, left


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_clean_releases(spark, workdir, scale):
    want, left = clean_records(tables(scale))
    found = clean.clean_releases(spark, tables(scale), f"{workdir}/out").collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want)
    assert {tuple(r) for r in spark.read.parquet(f"{workdir}/out/quarantine").collect()} == left


def store_releases(spark, where):
    """Made-up releases with null values, a repeated header, copies, and a file that has no line 0."""
    early, late = (datetime.datetime(2020, 1, day, tzinfo=UTC) for day in (1, 2))
    record = {name: name + "," * 27 for name in ("head", "one", "two", "three", "four", "five")}
    log = [
        ("a.csv", 0, record["head"], early), ("a.csv", 1, record["one"], late), ("a.csv", 1, record["one"], late), ("a.csv", 2, record["head"], None),
        ("a.csv", 3, None, early), ("a.csv", 4, "," * 27, early), ("a.csv", 5, "cut" + "," * 13, early), ("a.csv", 6, "in two" + "," * 14, early), ("a.csv", 7, "alone", early),
        ("b.csv", 1, record["one"], None), ("b.csv", 2, record["two"], None), ("b.csv", 3, record["head"], None), (None, 1, record["three"], early), ("b.csv", None, record["four"], None),
    ]
    spark.createDataFrame(log, "file_name string, line_no int, line string, landed_at timestamp").write.parquet(f"{where}/log_lines.parquet")
    zipped = []
    for lines in (["head", "two", "head"], ["head", "five"]):
        with zipfile.ZipFile(content := io.BytesIO(), "w") as archive:
            archive.writestr("a.csv", "\n".join(record[name] for name in lines))
        zipped.append(bytearray(content.getvalue()))
    rows = [("z.zip", zipped[0], early), (None, zipped[1], early)]
    spark.createDataFrame(rows, "archive_name string, content binary, landed_at timestamp").write.parquet(f"{where}/archives.parquet")


def test_clean_releases_with_odd_rows(spark, workdir):
    store_releases(spark, workdir)
    found = {(r.archive_name, r.file_name, r.line_no, r.line.replace(",", "")) for r in clean.clean_releases(spark, workdir, f"{workdir}/out").collect()}
    assert found == {("", "a.csv", 1, "one"), ("z.zip", "a.csv", 1, "two"), ("", None, 1, "three"), ("", "b.csv", None, "four"), ("", "b.csv", 3, "head"), ("", "a.csv", 5, "cut in two")}
    left = {(r.archive_name, r.file_name, r.line_no, r.line) for r in spark.read.parquet(f"{workdir}/out/quarantine").collect()}
    assert left == {("", "a.csv", 7, "alone")}


def test_clean_releases_reads_stored_lines_twice(spark, workdir, monkeypatch):
    """Once for the few lines that are no records, and once for the records."""
    plans, write = [], DataFrameWriter.parquet

    def watched(writer, path, *args, **options):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        return write(writer, path, *args, **options)

    store_releases(spark, workdir)
    monkeypatch.setattr(DataFrameWriter, "parquet", watched)
    clean.clean_releases(spark, workdir, f"{workdir}/out")
    assert sum(plan.count("/release-lines-") for plan in plans) == 2
