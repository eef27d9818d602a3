"""Groups of hosts with shared visitors against the best of all possible groupings."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from visitlog.operators.communities import two_sided_groups
from visitlog.plans.network import host_communities


def modularity(links, group_of):
    """Modularity of a grouping of hosts, each visitor being in the group that suits them best."""
    sizes = Counter(host for _, host in links)
    weights = Counter()
    for host, size in sizes.items():
        weights[group_of[host]] += size
    hosts_of = defaultdict(list)
    for visitor, host in links:
        hosts_of[visitor].append(group_of[host])
    gain = sum(max(n - len(met) * weights[g] / len(links) for g, n in Counter(met).items()) for met in hosts_of.values())
    return gain / len(links)


def groupings(hosts):
    """Every way to divide ``hosts`` into groups, as a mapping to group numbers."""
    if not hosts:
        yield {}
        return
    for rest in groupings(hosts[1:]):
        for group in range(len(set(rest.values())) + 1):
            yield {hosts[0]: group, **rest}


def test_groups_come_near_the_best_grouping(spark):
    rng = random.Random(5)
    for _ in range(2):
        hosts = [f"h{i}" for i in range(7)]
        links = sorted({(f"v{v}", rng.choice(hosts[:4] if v % 2 else hosts[3:])) for v in range(25) for _ in range(3)})
        found = two_sided_groups(spark.createDataFrame(links, "visitor string, host string"), "visitor", "host").collect()
        got = modularity(links, {r.host: r.label for r in found})
        assert got >= 0.9 * max(modularity(links, g) for g in groupings(hosts))


def lines_of(visits):
    """Made-up record lines of (visitor, host) pairs."""
    return [("made-up.csv", i, f"{visitor},," + "," * 17 + f"{host},B,,,") for i, (visitor, host) in enumerate(visits, 2)]


def write(spark, workdir, visits):
    lines = [("made-up.csv", 1, "header"), *lines_of(visits)]
    spark.createDataFrame(lines, "file_name string, line_no long, line string").coalesce(1).write.parquet(f"{workdir}/log_lines.parquet")


def test_planted_groups_of_hosts_are_found(spark, workdir):
    rng = random.Random(1)
    visits = [(f"v{v}", f"{'abc'[v % 3]}{rng.randrange(8)}") for v in range(240) for _ in range(4)]
    visits += [(f"v{v}", f"{'abc'[(v + 1) % 3]}0") for v in range(0, 240, 12)]  # some know another group's host
    visits += [("", f"{g}{i}") for g in "abc" for i in range(8)]  # no name: ties nobody together
    visits += [("single", "lonely")] * 3
    write(spark, workdir, visits)
    rows = {r.host: r for r in host_communities(spark, workdir).collect()}
    assert len(rows) == 25
    assert all(r.community == f"{h[0]}0_b" and r.n_hosts == 8 for h, r in rows.items() if h != "lonely_b")
    assert all(r.inside == 1 for h, r in rows.items() if h not in ("b0_b", "lonely_b"))
    assert 0.5 < rows["b0_b"].inside < 0.7  # 20 of its visitors belong to group a
    lonely = rows["lonely_b"]
    assert (lonely.community, lonely.n_hosts, lonely.inside) == ("lonely_b", 1, None)


def test_without_shared_visitors_every_host_is_alone(spark, workdir):
    write(spark, workdir, [("x", "a"), ("y", "b")])
    assert {(r.host, r.community) for r in host_communities(spark, workdir).collect()} == {("a_b", "a_b"), ("b_b", "b_b")}
