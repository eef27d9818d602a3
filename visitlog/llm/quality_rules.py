"""Quality rules for documents whose cutoffs are safe for good documents.

Fixed base rules remove texts that are too short or repeat themselves.  Four
more rules compare a measure of the text with a cutoff.  Their cutoffs become
stricter together, step by step, and each language goes as far as its labelled
good documents allow: to the last step that, with high confidence, rejects only
a small share of them.  The confidence comes from exact binomial bounds and
holds for all languages at once.

Everything is a DataFrame expression; texts are never shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitlog.llm.columns import let
from visitlog.llm.source_mix import WORD
from visitlog.operators.visits import fence
from visitlog.sources.storage import materialize

#: Words that make up a window when repetition inside a text is measured.
WINDOW_WORDS = 5
#: Each rule rejects values above its cutoff. The cutoffs of all rules, from the laxest step to the strictest.
STEPS = {
    "symbols_per_word": [10.0, 5.0, 3.0, 2.0, 1.5, 1.0, 0.7, 0.5, 0.3, 0.2, 0.1, 0.05],
    "repeated_lines": [0.95, 0.93, 0.9, 0.87, 0.84, 0.8, 0.76, 0.72, 0.67, 0.6, 0.5, 0.4],
    "repeated_words": [0.5, 0.4, 0.3, 0.25, 0.2, 0.18, 0.16, 0.14, 0.12, 0.1, 0.08, 0.05],
    "chars_per_word": [60.0, 40.0, 30.0, 25.0, 20.0, 17.0, 15.0, 13.0, 12.0, 11.0, 10.0, 9.0],
}


def _covered(starts: Column) -> Column:
    """Words in the windows that begin at the ascending ``starts``, each counted once."""
    return F.aggregate(
        starts,
        F.struct(F.lit(0).alias("covered"), F.lit(0).alias("until")),
        lambda done, at: F.struct(
            (done["covered"] + at + WINDOW_WORDS - F.greatest(at, done["until"])).alias("covered"), (at + WINDOW_WORDS).alias("until")
        ),
        lambda done: done["covered"],
    )


def _repeat_words(words: Column) -> Column:
    """Words of a text that lie in a window of WINDOW_WORDS words found at least twice in it."""
    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS), lambda at: F.xxhash64(F.slice(words, at + 1, WINDOW_WORDS))
    )

    def found_twice(placed: Column) -> Column:
        """Starts of the windows that equal the one before or after them in ``placed``, the windows sorted by hash."""

        def equal(x: Column, at: Column) -> Column:
            return F.coalesce(x["window"] == F.get(placed, at)["window"], F.lit(False))

        return F.array_sort(F.transform(F.filter(placed, lambda x, at: equal(x, at - 1) | equal(x, at + 1)), lambda x: x["at"]))

    def count(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda window, at: F.struct(window.alias("window"), at.alias("at"))))
        any_twice = F.size(F.array_distinct(windows)) < F.size(windows)
        return F.when(any_twice, _covered(let(placed, found_twice))).otherwise(0)

    return F.when(F.size(words) > WINDOW_WORDS, let(windows, count)).otherwise(0)


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts of every text of ``docs`` (``doc_id``, ``text``, ``lang``); all are 0 for a null text.

    ``n_words``; ``word_chars`` (characters in words); ``n_symbols`` (characters
    among ``#*$%&|<>``); ``n_dup_lines`` (lines with a word that equal an
    earlier line); ``n_repeat_words`` (words in five-word windows that occur
    twice or more in the text, all occurrences included).
    """
    split = docs.select(
        F.col("doc_id").alias("doc_id"),
        F.col("lang").alias("lang"),
        F.coalesce(F.col("text"), F.lit("")).alias("text"),
    )
    words = F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words")
    lines = F.filter(F.split("text", "\n", -1), lambda line: line.rlike(WORD)).alias("lines")
    split = fence(split.select("*", words, lines), ["words", "lines"])
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.regexp_replace("text", r"[\x20\x09-\x0D]+", "")),
        "n_symbols": F.length("text") - F.length(F.translate("text", "#*$%&|<>", "")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _repeat_words(F.col("words")),
    }
    return split.select("doc_id", "lang", *[count.cast("long").alias(name) for name, count in counts.items()])


def _log_factorial(n: Column) -> Column:
    """ln(n!) to about 1e-12: exact up to 20, Stirling's series above."""
    x = n.cast("double")
    stirling = x * F.log(x) - x + F.log(2 * math.pi * x) / 2 + 1 / (12 * x) - 1 / (360 * x * x * x) + 1 / (1260 * F.pow(x, F.lit(5.0)))
    return F.when(n <= 20, F.log(F.factorial(F.least(n, F.lit(20)).cast("int")).cast("double"))).otherwise(stirling)


def chance_of_at_most(k: Column, n: Column, p: float) -> Column:
    """The probability of at most ``k`` successes in ``n`` trials with chance ``p``, for ``k`` up to ``n * p``.

    Terms are added from ``k`` downwards.  They shrink at least as fast as a
    normal curve, so those further than twelve standard deviations off, which
    are left out, do not change a double.
    """
    ln_term = _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k) + k * math.log(p) + (n - k) * math.log1p(-p)
    terms = F.least(k, F.ceil(12 * F.sqrt(n.cast("double"))) + 60).cast("int")
    start = F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("sum"))
    total = F.aggregate(
        F.sequence(F.lit(0), terms),
        start,
        lambda done, i: F.struct(
            (done["term"] * (k - i) / (n - k + i + 1) * ((1 - p) / p)).alias("term"), (done["sum"] + done["term"]).alias("sum")
        ),
        lambda done: done["sum"],
    )
    return F.least(F.lit(1.0), F.exp(ln_term) * total)


def _with_step(measured: DataFrame) -> DataFrame:
    """``measured`` with ``step``, the first one at which a rule rejects the text (their number, if none does)."""
    words = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    values = {
        "symbols_per_word": F.col("n_symbols") / words,
        "repeated_lines": F.col("n_dup_lines") / (F.col("n_dup_lines") + 3.0),  # one repeated line alone says little
        "repeated_words": F.col("n_repeat_words") / words,
        "chars_per_word": F.col("word_chars") / words,
    }
    passed = [F.size(F.filter(F.array(*map(F.lit, STEPS[rule])), lambda cutoff: value <= cutoff)) for rule, value in values.items()]
    return measured.withColumn("step", F.least(*passed))


def learn_steps(stepped: DataFrame, labels: DataFrame, false_rejection: float, confidence: float) -> DataFrame:
    """The strictest safe step of each language: ``stratum``, ``strictest``.

    A step is safe if rules that wrongly rejected the share
    ``false_rejection`` of the good documents would reject as few of the
    labelled ones as it does with a probability of at most (1 -
    ``confidence``) / number of languages.  Steps need no further correction: a
    stricter one rejects all that a laxer one does, so they are in effect
    tested one after the other up to the first that fails.  With four languages
    and 1%, a language needs 436 labelled good documents; one with fewer has no
    safe step.
    """
    good = labels.filter("quality = 1").select("doc_id").distinct()
    # One small row per language and step leaves each task.
    counted = stepped.join(good, "doc_id", "left_semi").groupBy("lang", "step").agg(F.count("*").alias("n"))
    languages = counted.groupBy("lang").agg(F.sum("n").alias("n"), F.collect_list(F.struct("step", "n")).alias("first_rejected"))
    risk = F.lit(1 - confidence) / F.count("*").over(Window.partitionBy())
    tried = languages.withColumn("risk", risk).withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(len(STEPS["repeated_lines"]) - 1))))
    so_far = F.filter("first_rejected", lambda x: x["step"] <= F.col("step"))
    rejected = tried.withColumn("rejected", F.aggregate(so_far, F.lit(0).cast("long"), lambda done, x: done + x["n"]))
    safe = rejected.filter(F.col("rejected") <= F.col("n") * false_rejection).filter(chance_of_at_most(F.col("rejected"), F.col("n"), false_rejection) <= F.col("risk"))
    return safe.groupBy(F.col("lang").alias("stratum")).agg(F.max("step").alias("strictest"))


def judge_quality(docs: DataFrame, labels: DataFrame, false_rejection: float = 0.01, confidence: float = 0.95) -> DataFrame:
    """Counts and verdict for every text of ``docs`` (``doc_id``, ``text``, ``lang``).

    ``labels`` has ``doc_id`` and ``quality``, 1 for good documents; it may be
    empty.  Returns the columns of :func:`text_measures` without ``lang``, then
    ``base_failed`` (fewer than 10 words, or over a fifth of the words
    repeated) and ``kept`` (false if ``base_failed`` or if a rule rejects the
    text at the language's strictest safe step), one row per input row.  Null
    texts have no words; a null language is a language of its own; other
    columns are ignored.
    """
    measured = materialize(text_measures(docs), "text-measures")  # a few numbers per text, read twice
    stepped = _with_step(measured)
    # One row per language.
    safe = learn_steps(stepped, labels, false_rejection, confidence)
    judged = stepped.join(safe, F.col("lang").eqNullSafe(F.col("stratum")), "left")
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rejects = F.coalesce(F.col("step") <= F.col("strictest"), F.lit(False))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base_failed.alias("base_failed"), (~base_failed & ~rejects).alias("kept")
    )


def keep_good(docs: DataFrame, judged: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` was not rejected."""
    return docs.join(judged.filter(~F.col("kept")).select("doc_id"), "doc_id", "left_anti")
