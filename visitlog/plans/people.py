"""Who the people in the log are to each other: shared visitors, changed sides, misspelt names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlog.functions import keys as K
from visitlog.functions.fields import WIDTH_VISITEE, WIDTH_VISITOR
from visitlog.operators.counting import count_by_key, top_k_per_group
from visitlog.operators.visits import filter_min_fields
from visitlog.plans.reports import visits_of
from visitlog.sources.storage import materialize
from visitlog.sources.tables import log_lines

NAME_PARTS = ["last", "first", "mid"]
#: What a task that pairs the hosts of visitors gets, so that its counts fit in memory.
LINKS_PER_TASK = 150_000
PAIRS_PER_TASK = 2_000_000
#: A visitor with more hosts is shared out among tasks.
MANY_HOSTS = 1000


def hosts_that_met(links: DataFrame) -> DataFrame:
    """Numbers ``host`` < ``other`` of two hosts, once for each ``visitor`` of both.

    Links make many times as many pairs, so the number of tasks follows from
    the links.  A visitor with more than MANY_HOSTS hosts alone could fill a
    task: their hosts are dealt out to several, each of which gets all others.
    """
    busy = materialize(count_by_key(links, "visitor").where(F.col("n") > MANY_HOSTS), "busy-visitors")
    later = F.col("host") < F.col("other")

    few = links.join(busy, "visitor", "left_anti").repartition(links.count() // LINKS_PER_TASK + 1, "visitor")
    pairs = few.join(few.withColumnRenamed("host", "other"), "visitor").where(later)

    shared_out = materialize(links.join(busy, "visitor").withColumn("parts", F.ceil(F.col("n") / MANY_HOSTS)), "busy-links")
    n_pairs = busy.agg(F.sum(F.col("n") * (F.col("n") - 1) / 2)).first()[0] or 0
    tasks, place = int(n_pairs // PAIRS_PER_TASK) + 1, ["visitor", "part"]
    dealt = shared_out.select("visitor", "host", (F.col("host") % F.col("parts")).alias("part")).repartition(tasks, *place)
    copied = shared_out.select("visitor", F.col("host").alias("other"), F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"))
    busy_pairs = dealt.join(copied.repartition(tasks, *place), place).where(later)
    return pairs.select("host", "other").union(busy_pairs.select("host", "other"))


def related_hosts(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For each host, the ``k`` others whose visitors overlap most with theirs.

    ``similarity`` is the Jaccard similarity of two hosts' sets of visitors.
    Pairs of hosts are counted before they are shuffled.  There hosts are
    numbers, given in the order of their names, which take little memory.
    """
    visits = filter_min_fields(visits_of(log_lines(spark, tables_dir)), WIDTH_VISITEE)
    named = materialize(visits.select(K.visitee_key().alias("name"), K.visitor_key().alias("visitor")).distinct(), "host-visitors")
    hosts = materialize(count_by_key(named, "name", "size").orderBy("name").withColumn("host", F.monotonically_increasing_id()), "numbered-hosts")
    shared = count_by_key(hosts_that_met(named.join(hosts, "name").select("visitor", "host")), ["host", "other"], "n_shared")
    sizes = hosts.select("host", "size")
    sized = shared.join(sizes, "host").join(sizes.toDF("other", "other_size"), "other")
    similarity = F.col("n_shared") / (F.col("size") + F.col("other_size") - F.col("n_shared"))
    both_ways = F.array(F.struct("host", "other"), F.struct(F.col("other").alias("host"), F.col("host").alias("other")))
    pairs = sized.select(F.inline(both_ways), "n_shared", similarity.alias("similarity"))
    names = hosts.select("host", "name")
    best = top_k_per_group(pairs, "host", k, key="other", n="similarity").join(names, "host").join(names.toDF("other", "other_name"), "other")
    return best.select(F.col("name").alias("host"), F.col("other_name").alias("other"), "n_shared", "similarity")


def visitors_who_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People found both as visitors and as hosts, with their first month on each side.

    Names are ``last_first`` without the middle initial, which hosts lack.
    Each record gives one row for either side; one aggregate counts both.
    """
    visits = filter_min_fields(visits_of(log_lines(spark, tables_dir)), WIDTH_VISITEE)
    date = F.col("date")
    month = F.when(
        K.month_of_date_text(date).isNotNull(),
        F.concat(F.substring_index(date, "/", -1), F.lit("-"), F.lpad(F.substring_index(date, "/", 1), 2, "0")),
    )
    named = visits.select(
        K.visitee_key("visitor_last", "visitor_first").alias("visitor"), K.visitee_key().alias("host"), K.date_text().alias("date")
    ).select("visitor", "host", month.alias("month"))
    sides = F.array(
        F.struct(F.col("visitor").alias("person"), F.lit(False).alias("hosting")), F.struct(F.col("host").alias("person"), F.lit(True).alias("hosting"))
    )
    hosting = F.col("hosting")
    people = named.select("month", F.inline(sides)).where(F.col("person") != "_").groupBy("person")
    return people.agg(
        F.count_if(~hosting).alias("n_visits"),
        F.count_if(hosting).alias("n_hosted"),
        F.min(F.when(~hosting, F.col("month"))).alias("first_visit"),
        F.min(F.when(hosting, F.col("month"))).alias("first_hosted"),
    ).where((F.col("n_visits") > 0) & (F.col("n_hosted") > 0))


def _pairs(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Structs ``a`` and ``b`` of two differing names whose rows agree in ``on``."""
    return left.select(*on, F.col("name").alias("a")).join(right.select(*on, F.col("name").alias("b")), on).select("a", "b")


def one_typo_apart(names: DataFrame, part: str) -> DataFrame:
    """Pairs of ``names`` that differ in ``part`` by one character and agree in the other parts.

    Two texts differ by one replaced character if they agree once the
    character at the same place is left out, and by an inserted one if one
    text equals the other with a character left out.  So names are joined on
    what is left of them, where place 0 leaves the text whole.  At most one
    name per place and letter shares it.  The join compares only a hash of
    that and the other parts; the few pairs found are checked.
    """
    others = [name for name in NAME_PARTS if name != part]
    text = F.col(part)
    places = F.sequence(F.lit(0), F.length(text))
    without = F.transform(places, lambda at: F.xxhash64(*others, F.concat(F.substring(text, F.lit(1), at - 1), F.substring(text, at + 1, F.length(text)))))
    left = names.select("name", F.posexplode(without).alias("at", "rest"))
    pairs = left.toDF("a", "at_a", "rest").join(left.toDF("b", "at_b", "rest"), "rest")
    a, b = F.col(f"a.{part}"), F.col(f"b.{part}")
    replaced, inserted = (F.col("at_a") == F.col("at_b")) & (a < b), (F.col("at_a") == 0) & (F.col("at_b") > 0)
    same_others = [F.col(f"a.{name}") == F.col(f"b.{name}") for name in others]
    # One of two equal letters in a row can be left out at either place, which finds a pair twice.
    return pairs.where((replaced | inserted) & same_others[0] & same_others[1]).where(F.levenshtein(a, b, 1) == 1).select("a", "b").distinct()


def likely_same_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of visitor names that one typing error or a missing middle initial sets apart.

    Names are compared without case and without spaces around their parts;
    the name with more records (then the smaller one) comes first.
    """
    visits = filter_min_fields(visits_of(log_lines(spark, tables_dir)), WIDTH_VISITOR)
    parts = [F.lower(F.trim(f"visitor_{part}")).alias(part) for part in NAME_PARTS]
    counted = materialize(count_by_key(visits.select(*parts), NAME_PARTS), "visitor-names")
    # Ordered by this struct, the name that comes first in a pair is the smaller one.
    names = counted.select(*NAME_PARTS, F.struct((-F.col("n")).alias("less"), *NAME_PARTS).alias("name"))
    initial = F.col("mid") == ""
    pairs = (
        one_typo_apart(names, "last")
        .union(one_typo_apart(names, "first"))
        .union(_pairs(names.where(initial), names.where(~initial), ["last", "first"]))
    )
    ordered = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    return ordered.select(
        *[F.col(f"a.{part}").alias(f"visitor_{part}") for part in NAME_PARTS],
        (-F.col("a.less")).alias("n"),
        *[F.col(f"b.{part}").alias(f"variant_{part}") for part in NAME_PARTS],
        (-F.col("b.less")).alias("n_variant"),
    )
