"""Who is connected to whom: visitors and hosts linked by visit records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitlog.functions import keys as K
from visitlog.functions.fields import WIDTH_VISITEE
from visitlog.operators.communities import two_sided_groups
from visitlog.operators.counting import count_by_key
from visitlog.operators.graph import connected_components
from visitlog.operators.visits import filter_min_fields
from visitlog.plans.reports import visits_of
from visitlog.sources.storage import delete_own, materialize, source_path
from visitlog.sources.tables import log_lines

#: Rounds after which the shares of a walk are exact to about ten digits.
WALK_ROUNDS = 30
#: Hosts whose shares are sent to every executor (some 50 bytes each).
MOST_SENT = 1_000_000


def visit_edges(visits: DataFrame) -> DataFrame:
    """Distinct visitor-host links: ``src`` ('v:' + visitor key), ``dst`` ('h:' + host key)."""
    kept = filter_min_fields(visits, WIDTH_VISITEE)
    return kept.select(
        F.concat(F.lit("v:"), K.visitor_key()).alias("src"), F.concat(F.lit("h:"), K.visitee_key()).alias("dst")
    ).distinct()


def visitor_host_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each visitor and host node with the smallest node label of its component."""
    return connected_components(visit_edges(visits_of(log_lines(spark, tables_dir))))


def meet_again(across: DataFrame, steps: DataFrame) -> DataFrame:
    """``host`` and ``moved``: where the ``step`` of each host in ``steps`` goes through visitors with several hosts."""
    share = F.sum(F.col("step") * F.col("out")).over(Window.partitionBy("visitor"))
    met = across.join(steps, "host").select("host", (share * F.col("into")).alias("moved"))
    return met.groupBy("host").agg(F.sum("moved").alias("moved"))


def walk_shares(links: DataFrame, start: str, back: float) -> DataFrame:
    """``host`` and ``score``: where a walk over shared visitors spends its time.

    ``links`` has ``visitor``, ``host`` and ``n`` (records), all in one piece
    with the host ``start``.  Each round returns to ``start`` with probability
    ``back``; otherwise it goes from the host to the visitor of any of its
    records, and to the host of any of that visitor's.

    The shares solve a linear system whose eigenvalues lie between ``back`` and
    1, so Chebyshev's iteration needs far fewer rounds than following the walk.
    Each round is stored.  The links are kept grouped by visitor, and the shares
    of the hosts, far fewer than the links, are sent to them: a round moves no
    link.  Only with more than ``MOST_SENT`` hosts are links moved to the shares.
    Visitors with one host lead back to it, so their links take no part.
    """
    spark = links.sparkSession
    visitor = Window.partitionBy("visitor")
    of_host = materialize(links.groupBy("host").agg(F.sum("n").alias("of_host")), "host-records")
    sent = F.broadcast if of_host.count() <= MOST_SENT else lambda hosts: hosts
    single, into = F.count(F.lit(1)).over(visitor) == 1, F.col("n") / F.sum("n").over(visitor)
    steps = links.join(sent(of_host), "host").select("visitor", "host", single.alias("single"), (F.col("n") / F.col("of_host")).alias("out"), into.alias("into")).persist()
    stay = F.sum(F.when(F.col("single"), F.col("out")).otherwise(0.0))
    first = F.when(F.col("host") == start, back).otherwise(0.0)
    state = steps.groupBy("host").agg(stay.alias("stay")).select("host", "stay", F.lit(0.0).alias("score"), F.lit(0.0).alias("step"), first.alias("rest"))
    state, middle, half = materialize(state, "walk"), (1 + back) / 2, (1 - back) / 2
    across = steps.where("NOT single")
    size, blend = 1 / middle, 0.0
    for number in range(WALK_ROUNDS):
        if number:
            blend = (half * size) ** 2 / (2 if number == 1 else 4)
            size = 1 / (middle - blend / size)
        stepped = state.withColumn("step", F.col("rest") + blend * F.col("step"))
        moved = meet_again(across, sent(stepped.select("host", "step")))
        arrived = F.coalesce("moved", F.lit(0.0)) + F.col("stay") * F.col("step")
        rest = F.col("rest") - size * (F.col("step") - (1 - back) * arrived)
        new = stepped.join(moved, "host", "left").select("host", "stay", (F.col("score") + size * F.col("step")).alias("score"), "step", rest.alias("rest"))
        done, state = source_path(state), materialize(new, "walk")
        delete_own(spark, done)
    steps.unpersist()
    delete_own(spark, source_path(of_host))
    return state.select("host", "score")


def hosts_close_to_potus(spark: SparkSession, tables_dir: str, start: str = "_potus", back: float = 0.15) -> DataFrame:
    """How closely each host is tied to ``start`` through shared visitors, directly or over several steps.

    ``score`` is the share of time that a walk over shared visitors spends at
    the host, and ``lift`` how much that is above the host's share of records.
    """
    visits = filter_min_fields(visits_of(log_lines(spark, tables_dir)), WIDTH_VISITEE)
    links = materialize(count_by_key(visits.select(K.visitor_key().alias("visitor"), K.visitee_key().alias("host")), ["visitor", "host"]), "visitor-host-counts")
    if links.where(F.col("host") == start).isEmpty():
        return spark.createDataFrame([], "host string, score double, lift double")
    least = F.min("host").over(Window.partitionBy("visitor"))  # ties all hosts of a visitor together
    nodes = connected_components(links.select(F.col("host").alias("src"), least.alias("dst")).distinct())
    own = nodes.where(F.col("node") == start).select("component")
    reached = nodes.join(own, "component", "left_semi").select(F.col("node").alias("host"))
    scores = walk_shares(links.join(reached, "host", "left_semi"), start, back)
    total = links.agg(F.sum("n").alias("total"))
    shares = links.groupBy("host").agg(F.sum("n").alias("n")).crossJoin(F.broadcast(total))  # one row
    return scores.join(shares, "host").select("host", "score", (F.col("score") * F.col("total") / F.col("n")).alias("lift"))


def host_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of hosts who mostly share visitors among themselves.

    ``community`` is the group's smallest host, ``n_hosts`` its size, and
    ``inside`` the share of the host's shared visitors who belong to the group.
    A visitor counts once for each host, however often they came.  Visitors
    without a name or with one host tie nobody together; a host with only such
    visitors is a group of its own, and its ``inside`` is null.
    """
    visits = filter_min_fields(visits_of(log_lines(spark, tables_dir)), WIDTH_VISITEE)
    links = visits.select(K.visitor_key().alias("visitor"), K.visitee_key().alias("host")).distinct()
    links = materialize(links, "host-visitors")
    several = links.where(F.translate("visitor", "_ ", "") != "").groupBy("visitor").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    groups = two_sided_groups(links.join(several, "visitor", "left_semi"), "visitor", "host")
    named = groups.groupBy("label").agg(F.min("host").alias("community"), F.count(F.lit(1)).alias("n_hosts"))
    found = groups.join(named, "label").select("host", "community", "n_hosts", "inside")
    return links.select("host").distinct().join(found, "host", "left").select(
        "host", F.coalesce("community", "host").alias("community"), F.coalesce("n_hosts", F.lit(1)).alias("n_hosts"), "inside"
    )
