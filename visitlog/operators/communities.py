"""Groups within a two-sided network, such as hosts who share visitors among themselves.

A link counts as much as it exceeds what chance would give: with ``m`` links in
all, nodes with ``k`` and ``d`` links are expected to share ``k * d / m``.  The
sum over all links inside groups, divided by ``m``, is the network's modularity.

Nodes of one side link only to the other, so a whole side can choose its groups
at once without two nodes getting in each other's way.  The best group of a node
is never worse than none.  The sides take turns, then pairs of groups that gain
from it are joined; no step lowers the modularity, so the work comes to an end.
Each step joins links with labels and counts them; nothing grows with the square
of a node's links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlog.sources.storage import delete_own, materialize, source_path


def _replace(old: DataFrame, new: DataFrame, name: str) -> DataFrame:
    """Store ``new``, then remove the stored table ``old`` that it was made from."""
    stored = materialize(new, name)
    delete_own(old.sparkSession, source_path(old))
    return stored


def _choose(links: DataFrame, labels: DataFrame, mover: str, settled: str, total: int) -> DataFrame:
    """The best group of each ``mover``, given those of the other side: ``label``, ``size`` and ``loss`` (gain below zero)."""
    offers = links.join(labels.select(settled, "label"), settled).groupBy(mover, "label").agg(
        F.count(F.lit(1)).alias("n"), F.first(f"{mover}_links").alias("size")
    )
    weights = labels.groupBy("label").agg(F.sum("size").alias("weight"))
    loss = F.col("size") * F.col("weight") / total - F.col("n")
    best = offers.join(weights, "label").groupBy(mover).agg(F.min(F.struct(loss.alias("loss"), "label", "size")).alias("best"))
    return best.select(mover, "best.*")


def _settle(links: DataFrame, right: DataFrame, names: tuple[str, str], total: int, least_rise: float) -> tuple[DataFrame, DataFrame]:
    """Let the sides take turns until a turn raises the modularity by less than ``least_rise``."""
    a, b = names
    reached, left = -1.0, None
    while True:
        chosen = _choose(links, right, a, b, total)
        left = materialize(chosen, "groups") if left is None else _replace(left, chosen, "groups")
        right = _replace(right, _choose(links, left, b, a, total), "groups")
        now = -right.agg(F.sum("loss")).first()[0] / total
        if now - reached < least_rise:
            return left, right
        reached = now


def _joined(links: DataFrame, left: DataFrame, right: DataFrame, names: tuple[str, str], total: int, least_rise: float) -> DataFrame:
    """New names (``now``) of the groups (``label``) once those that gain from it are joined."""
    a, b = names
    marked = links.join(left.select(a, F.col("label").alias("a")), a).join(right.select(b, F.col("label").alias("b")), b)
    cells = materialize(marked.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")), "group-links")
    renamed = materialize(right.select("label", F.col("label").alias("now")).distinct(), "group-names")
    while True:
        sides = F.array(
            F.struct(F.col("a").alias("label"), F.col("n").alias("n_a"), F.lit(0).cast("long").alias("n_b")),
            F.struct(F.col("b").alias("label"), F.lit(0).cast("long").alias("n_a"), F.col("n").alias("n_b")),
        )
        groups = cells.select(F.inline(sides)).groupBy("label").agg(F.struct(F.sum("n_a").alias("a"), F.sum("n_b").alias("b")).alias("of"))
        pairs = cells.where("a != b").groupBy(F.least("a", "b").alias("x"), F.greatest("a", "b").alias("y")).agg(F.sum("n").alias("n"))
        sized = pairs.join(groups.select(F.col("label").alias("x"), F.col("of").alias("of_x")), "x").join(
            groups.select(F.col("label").alias("y"), F.col("of").alias("of_y")), "y"
        )
        chance = (F.col("of_x.a") * F.col("of_y.b") + F.col("of_y.a") * F.col("of_x.b")) / total
        gaining = sized.select(F.struct((chance - F.col("n")).alias("loss"), "x", "y", "n").alias("pair")).where("pair.loss < 0")
        best = gaining.select("pair", F.explode(F.array("pair.x", "pair.y")).alias("label")).groupBy("label").agg(F.min("pair").alias("pair"))
        # Two groups that are each other's best form a core (the best pair of all always does); those that like either end most may follow.
        cores = best.groupBy("pair").count().where("count = 2").select(F.col("pair.x").alias("new"), F.explode(F.array("pair.x", "pair.y")).alias("partner"))
        partner = F.when(F.col("label") == F.col("pair.x"), F.col("pair.y")).otherwise(F.col("pair.x"))
        followers = best.withColumn("partner", partner).join(cores, "partner").join(groups, "label")
        before = Window.partitionBy("new").orderBy(F.col("label") != F.col("new"), "pair.loss", "label").rowsBetween(Window.unboundedPreceding, -1)
        # Each is held against all before it, so that together they gain at least the sum.
        crowd = (F.col("of.a") * F.sum("of.b").over(before) + F.col("of.b") * F.sum("of.a").over(before)) / total
        agreed = followers.select(F.col("label").alias("old"), "new", (crowd - F.col("pair.n")).alias("loss")).where("old != new AND loss < 0")
        agreed = materialize(agreed, "group-pairs")
        gain = -(agreed.agg(F.sum("loss")).first()[0] or 0.0) / total
        if gain > 0:
            renamed = _replace(renamed, renamed.join(agreed, F.col("now") == F.col("old"), "left").select("label", F.coalesce("new", "now").alias("now")), "group-names")
        if gain >= least_rise:
            for side in ("a", "b"):
                news = agreed.select(F.col("old").alias(side), "new")
                cells_now = cells.join(news, side, "left").withColumn(side, F.coalesce("new", side)).drop("new")
                cells = _replace(cells, cells_now.groupBy("a", "b").agg(F.sum("n").alias("n")), "group-links")
        delete_own(links.sparkSession, source_path(agreed))
        if gain < least_rise:
            delete_own(links.sparkSession, source_path(cells))
            return renamed


def two_sided_groups(links: DataFrame, left: str, right: str, least_rise: float = 0.001) -> DataFrame:
    """``right``, ``label`` and ``inside`` for every node of that side in ``links`` (distinct ``left``, ``right``).

    Nodes with equal labels form a group; ``inside`` is the share of a node's
    links that lead to nodes of the other side in the same group.  Steps that
    raise the modularity by less than ``least_rise`` end the search.  Equal
    choices go to the smaller label, so repeated runs agree.
    """
    spark, names = links.sparkSession, (left, right)
    of_left = links.groupBy(left).agg(F.count(F.lit(1)).alias(f"{left}_links"))
    of_right = links.groupBy(right).agg(F.count(F.lit(1)).alias(f"{right}_links"))
    links = materialize(links.join(of_left, left).join(of_right, right), "links")
    total = links.count()
    alone = links.select(right, F.col(right).alias("label"), F.col(f"{right}_links").alias("size")).distinct()
    if not total:
        return alone.select(right, "label", F.lit(0.0).alias("inside"))
    lefts, rights = _settle(links, materialize(alone, "groups"), names, total, least_rise)
    renamed = _joined(links, lefts, rights, names, total, least_rise)
    delete_own(spark, source_path(lefts))
    rights = _replace(rights, rights.join(renamed, "label").select(right, F.col("now").alias("label"), "size"), "groups")
    delete_own(spark, source_path(renamed))
    lefts, rights = _settle(links, rights, names, total, least_rise)
    met = links.join(lefts.select(left, F.col("label").alias("other")), left).join(rights.select(right, "label"), right)
    found = materialize(met.groupBy(right, "label").agg(F.avg((F.col("other") == F.col("label")).cast("double")).alias("inside")), "found-groups")
    for done in (links, lefts, rights):
        delete_own(spark, source_path(done))
    return found
