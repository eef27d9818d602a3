"""What each stage of the corpus pipeline does to made-up documents."""

from __future__ import annotations

import corpus_pipeline as pipeline
import pytest
from made_up_text import prose
from pyspark.sql import functions as F

PASSAGE = "\n".join(" ".join(prose(90 + i, 30)) for i in range(3))
TEXTS = {
    0: " ".join(prose(0, 200)), 1: " ".join([*prose(0, 200), "more"]),  # near copies
    2: f"start {' '.join(prose(2, 40))}\n{PASSAGE}", 3: f"{PASSAGE}\n{' '.join(prose(3, 60))}", 4: PASSAGE,  # a passage in three documents
    5: "too short", 6: None, 7: "", 8: "again and " * 40,  # these fail the base rules
    **{i: " ".join(prose(i, 100)) for i in range(10, 60)},
}


@pytest.fixture()
def corpus(spark, workdir):
    rows = [(i, text, "en", "ab"[i % 2], len(text or ""), "own", 1) for i, text in TEXTS.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, class_id string, copies int")
    docs.write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{workdir}/labels.parquet")
    return docs, workdir


def ids(docs):
    return sorted(r.doc_id for r in docs.select("doc_id").collect())


def test_each_stage(spark, corpus):
    docs, tables = corpus
    good = pipeline.drop_poor_documents(spark, docs, tables)
    assert ids(good) == sorted(set(TEXTS) - {5, 6, 7, 8}) and good.columns == docs.columns

    shorter = pipeline.drop_repeated_lines(spark, docs, tables)
    texts = {r.doc_id: (r.text, r.n_chars) for r in shorter.collect()}
    own = " ".join(prose(3, 60))
    assert texts[3] == (own, len(own)) and texts[2][0] == TEXTS[2] and shorter.columns == docs.columns
    assert set(TEXTS) - set(texts) == {4}  # nothing but the passage; texts that were empty before stay

    single = pipeline.drop_near_duplicates(spark, docs, tables)
    assert set(TEXTS) - set(ids(single)) == {1} and single.columns == docs.columns

    mixed = pipeline.mix_to_weights(spark, docs.filter("doc_id > 9"), tables)
    words = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(F.size(F.split("text", " "))).alias("n")).collect()}
    assert mixed.columns == docs.columns and words["b"] == pytest.approx(2 * words["a"], rel=0.1)

    packed = pipeline.pack(spark, docs, tables)
    assert set(ids(packed)) == set(TEXTS)


def test_the_whole_run_and_empty_tables(spark, corpus):
    docs, tables = corpus
    assert set(ids(pipeline.run(spark, tables))) <= set(TEXTS) - {1, 4, 5, 6, 7, 8}
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs.limit(0), tables).count() == 0
