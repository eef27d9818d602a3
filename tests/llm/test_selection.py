"""Quality rules, source mixing, page text and vector search against plain Python."""

from __future__ import annotations

import math
import time

import numpy as np
import pytest
from made_up_text import documents, prose
from pyspark.sql import functions as F

from visitlog.llm import quality_rules as quality
from visitlog.llm import vector_search
from visitlog.llm.page_text import extract_pages, main_text
from visitlog.llm.source_mix import mix_sources, repeat_documents
from visitlog.llm.vector_search import nearest_vectors


@pytest.mark.parametrize("k, n, p", [(0, 5, 0.3), (3, 40, 0.1), (18, 2000, 0.01), (0, 3000, 0.0025), (900, 100_000, 0.01)])
def test_binomial_chance_is_exact(spark, k, n, p):
    got = spark.range(1).select(quality.chance_of_at_most(F.lit(k), F.lit(n), p)).first()[0]
    terms = [math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p) + (n - i) * math.log1p(-p) for i in range(k + 1)]
    assert got == pytest.approx(math.fsum(map(math.exp, terms)), rel=1e-6)


def test_measures_of_odd_texts(spark):
    texts = [None, "", " \n ", "a b c d e a b c d e", "x " * 12, "one line\n\none line\n $5 <b>", "é" * 9]
    rows = quality.text_measures(documents(spark, texts)).orderBy("doc_id").drop("lang").collect()
    assert [tuple(r)[1:] for r in rows] == [(0, 0, 0, 0, 0), (0, 0, 0, 0, 0), (0, 0, 0, 0, 0), (10, 10, 0, 0, 10), (12, 12, 0, 0, 12), (6, 19, 3, 1, 0), (1, 9, 0, 0, 0)]


def test_learnt_cutoffs_reject_junk_and_spare_good_texts(spark):
    n = 3000
    texts = [" ".join(prose(i, 12)) for i in range(n)] + [" ".join(w + "###" for w in prose(n + i, 12)) for i in range(50)]
    labels = spark.range(len(texts)).select(F.col("id").alias("doc_id"), (F.col("id") < n).cast("int").alias("quality"))
    judged = quality.judge_quality(documents(spark, texts), labels).collect()
    kept = {r.doc_id for r in judged if r.kept}
    assert len(judged) == len(texts) and not {i for i in kept if i >= n} and len(kept) >= 0.99 * n
    unlabelled = quality.judge_quality(documents(spark, texts), labels.limit(0))
    assert unlabelled.filter("kept").count() == len(texts)


def test_few_labels_are_enough_and_good_texts_are_safe(spark):
    # Of each language's good texts, 1.5% hold symbols; junk holds many more.
    texts = [" ".join(w + "#" * (i % 66 == 0) for w in prose(i, 12)) for i in range(1000)] + [" ".join(w + "####" for w in prose(2000 + i, 12)) for i in range(40)]
    docs = documents(spark, texts).withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "en")).withColumn("step", F.lit("clash"))
    labels = spark.range(1000).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"))
    kept = {r.doc_id for r in quality.judge_quality(docs, labels.union(labels.limit(50))).collect() if r.kept}
    assert kept == set(range(1000))  # 500 labels a language reject the junk, and no step that costs good texts is safe
    few = quality.judge_quality(docs, labels.filter("doc_id < 600"))  # 300 a language can't show that 1% is kept
    assert few.filter("kept").count() == len(texts) and quality.judge_quality(docs.limit(0), labels).count() == 0


def test_steps_keep_their_promise():
    rng = np.random.default_rng(5)
    n, risk = 500, 0.05 / 4
    # A step that truly rejects 1.2% of the good documents is taken for safe less often than the risk.
    most = max(k for k in range(5) if sum(math.comb(n, i) * 0.01**i * 0.99 ** (n - i) for i in range(k + 1)) <= risk)
    assert (rng.binomial(n, 0.012, 20_000) <= most).mean() <= risk


def test_sources_reach_their_targets(spark):
    sources = ["a"] * 3000 + ["b"] * 100 + ["c"] * 1500 + [None] * 400
    docs = documents(spark, ["w " * (1 + i % 9) for i in range(5000)], sources=sources)
    rows = mix_sources(docs, seed=1).collect()
    size, target, taken = {}, {}, {}
    for r in rows:
        of = sources[r.doc_id]
        size[of], target[of] = r.source_size, r.target
        taken[of] = taken.get(of, 0) + r.taken
        assert r.taken <= 3 * r.size
    assert target["b"] == 3 * size["b"] and sum(target.values()) == pytest.approx(sum(size.values()))
    assert all(taken[of] == pytest.approx(target[of], rel=0.01) for of in target)
    assert rows == mix_sources(docs, seed=1).collect()
    mixed = repeat_documents(docs, mix_sources(docs, seed=1))
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in rows)
    odd = mix_sources(documents(spark, [None, "", "a b"], sources=["x", "x", None]), seed=1)
    assert {(r.doc_id, r.size) for r in odd.collect()} == {(0, 0), (1, 0), (2, 2)}
    assert mix_sources(docs.limit(0), seed=1).count() == 0


def test_a_mix_misses_its_target_by_less_than_one_long_document(spark):
    lengths = [5000, 2000, 900] + [10 + i % 50 for i in range(300)]
    docs = documents(spark, ["w " * n for n in lengths * 3], sources=["a"] * 303 + ["b"] * 303 + ["c"] * 303)
    repeated = docs.union(docs.filter("doc_id < 20"))
    for seed in range(3):
        rows = mix_sources(docs, seed).collect()
        for source in range(3):
            part = [r for r in rows if r.doc_id // 303 == source]
            assert abs(sum(r.taken for r in part) - part[0].target) <= max(lengths)
        copies = mix_sources(repeated, seed).groupBy("doc_id").agg(F.count_distinct("copies").alias("n"))
        assert copies.filter("n > 1").count() == 0


def test_page_text(spark):
    long = "This is a long sentence about the things that are in the news of the day, and it goes on for a while."
    pages = {  # made-up pages
        f"<nav><a href=/>Home</a></nav><article><header><h1>Top &amp; first</h1></header><p>{long}<br>more</p><form>Name</form><p>End.</article><footer>(c)</footer>": f"Top & first\n{long} more\nEnd.",
        f"<div class='cookie-notice'>{long}</div><h2>Title</h2><p>{long}</p><p>Short.</p><p>{long}</p><div id=comments><p>{long}</p></div>": f"Title\n{long}\nShort.\n{long}",
        "<script>var a='<p>x</p>'</script><!-- <p>y</p> --><p>z &lt; 1 <b>bold</b>ly": "z < 1 boldly",
        "": "", "<nav>only menu</nav>": "", "< not a tag > &": "< not a tag > &",
    }
    rows = [(i, "u", html) for i, html in enumerate(pages)] + [(99, None, None)]
    got = {r.page_id: (r.text, r.n_chars) for r in extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {**{i: (text, len(text)) for i, text in enumerate(pages.values())}, 99: ("", 0)}


def test_text_beside_article_elements():
    long = "This is a long sentence about the things that are in the news of the day, and it goes on for a while."
    cards = "<article><h3>Card</h3></article><article><a href=/x>Another card</a></article>"
    assert main_text(f"{cards}<div><h2>Title</h2><p>{long}</p><p>Short.</p><p>{long}</p></div>") == f"Title\n{long}\nShort.\n{long}"
    assert main_text(f"<div>Print</div><article><h1>Title</h1><p>{long}</p></article><div>Top</div>") == f"Title\n{long}"


def test_forms_and_class_names_around_a_whole_page():
    long = "This is a long sentence about the things that are in the news of the day, and it goes on for a while."
    article = f"<nav>Menu</nav><article><h1>Title</h1><p>{long}</p></article>"
    for wrapper in ("form id=aspnetForm", "div class='page has-sidebar'", "div class=no-comments"):
        end = wrapper.split()[0]
        assert main_text(f"<{wrapper}>{article}<div class=sidebar>{long}</div></{end}>") == f"Title\n{long}"
    assert main_text(f"<form><div class=content-sidebar-wrap><p>{long}</p><p>{long}</p></div><div class=sidebar>{long}</div></form>") == f"{long}\n{long}"
    comments = f"<div id=comments><article class=comment>{long * 9}</article></div>"
    assert main_text(f"{article}{comments}<div class=related><article>Card</article></div><form>Name</form>") == f"Title\n{long}"


def test_broken_markup_and_names_that_are_subjects():
    long = "This is a long sentence about the things that are in the news of the day, and it goes on for a while."
    pages = {  # made-up pages
        f"<article><h1>T</h1><a name=top><p>{long}</p><p>{long}</p></article>": f"T\n{long}\n{long}",
        f"<article><p>{long}</p><p><a href=/x>left open</p><p>{long}</p></article>": f"{long}\nleft open\n{long}",
        f"<p hidden>x<p>{long}<p>{long}": f"{long}\n{long}",
        f"<article><p>{long}</p><p><a href=/x>The whole report</a></p><p>{long}</p><ul><li><a href=/y>One</a><li><a href=/z>Two</a></ul></article>": f"{long}\nThe whole report\n{long}",
        f"<article><div class=search-and-rescue>{long}</div><div id=social-history>{long}</div><div class=search-box>Find</div></article>": f"{long}\n{long}",
        f"<article><h1>T</h1><p>{long}</p></article><article><h3>Next</h3><p>Soon.</p></article>": f"T\n{long}",
        "one <b": "one", "<!-- open <p>x</p>": "", "x<!": "x",
    }
    assert {page: main_text(page) for page in pages} == pages


@pytest.mark.parametrize("part", ["<a ", "<a \">\"", "<!", "<form>", "<div></b>", "<i x><p>", "<script></script ", "<li x>"])
def test_time_follows_the_length_of_a_page(part):
    start = time.process_time()
    main_text(part * (400_000 // len(part)))
    assert time.process_time() - start < 10


def test_nearest_vectors_against_all(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 8)) * 3
    points = (centres[rng.integers(0, 30, 3000)] + rng.normal(size=(3000, 8))).round(3)
    points[100:400] = points[100]  # many equal vectors
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    odd = [(3000, None), (3020, [0.0] * 8), (3040, [float("nan")] * 8), (3060, [None] + [1.0] * 7), (3080, [1.0])]
    found = nearest_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), every=20, k=10).collect()
    answers = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        answers.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for q in range(0, 3000, 20):
        scores = points @ points[q]
        scores[q] = -np.inf
        best = np.lexsort((np.arange(3000), -scores.round(9)))[:10]
        assert len(answers[q]) == 10 and q not in answers[q]
        hits += len(set(answers[q]) & set(best.tolist()))
    assert set(answers) == set(range(0, 3000, 20)) and hits >= 0.9 * 1500
    assert nearest_vectors(spark.createDataFrame(odd, "vec_id long, embedding array<double>"), every=20, k=10).count() == 0


def test_neighbours_are_found_among_many_lists(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "LIST_ROWS", 5)  # as many lists as a large table has
    points = np.random.default_rng(2).normal(size=(6000, 32))  # without clusters
    points /= np.linalg.norm(points, axis=1)[:, None]
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in nearest_vectors(table, every=60, k=10).collect()}
    scores = points[::60] @ points.T
    scores[np.arange(100), np.arange(0, 6000, 60)] = -np.inf
    true = {(60 * q, int(i)) for q, row in enumerate(scores) for i in np.argsort(-row)[:10]}
    assert len(found & true) >= 0.95 * len(true)


def test_centroids_of_a_sample_with_one_large_group():
    rng = np.random.default_rng(3)
    sample = np.concatenate([np.ones((4000, 6)) + rng.normal(size=(4000, 6)) * 1e-4, rng.normal(size=(1000, 6))])
    centroids = vector_search.fit_centroids(sample, 60)
    assert len(centroids) > 10 and np.isfinite(centroids).all()
    assert sorted(set(vector_search.shelve(centroids, 4).tolist())) == [0, 1, 2, 3]
