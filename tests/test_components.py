"""Connected components against a union-find over the same links."""

from __future__ import annotations

from conftest import tables

from visitlog.operators.graph import connected_components
from visitlog.plans.network import visit_edges, visitor_host_components
from visitlog.plans.reports import visits_of
from visitlog.sources.tables import log_lines


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def smallest_label(edges):
    roots = union_find(edges)
    best = {}
    for node, root in roots.items():
        best[root] = min(best.get(root, node), node)
    return {node: best[root] for node, root in roots.items()}


def test_long_chain_and_star(spark):
    # made-up graph: a 40-node chain, a star, an isolated pair and a self-link
    edges = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(40)]
    edges += [("hub", f"s{i}") for i in range(25)] + [("x", "y"), ("z", "z")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == smallest_label(edges)


def test_visitor_host_components(spark):
    where = tables("sf0.01")
    links = [(r.src, r.dst) for r in visit_edges(visits_of(log_lines(spark, where))).collect()]
    got = {r.node: r.component for r in visitor_host_components(spark, where).collect()}
    assert got == smallest_label(links)
