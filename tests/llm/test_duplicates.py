"""Near duplicates, repeated passages and repeated lines against brute force."""

from __future__ import annotations

import random

from made_up_text import documents, prose
from pyspark.sql import functions as F

from visitlog.llm import near_duplicates as near
from visitlog.llm.repeated_lines import repeated_lines, without_repeated_lines
from visitlog.llm.repeated_passages import repeated_passages


def edited(words, places):
    return [f"x{i}" if i in places else w for i, w in enumerate(words)]


def shingles(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near, "BLOCK_ROWS", 7)  # groups span several blocks
    base = prose(1, 300)
    texts = [" ".join(edited(base, {10 * i, 10 * i + 1})) for i in range(25)]  # a chain of near copies
    texts += [" ".join(base)] * 12 + [None, "", "  ", "two words", "two  words", "two other", "near " * 400]
    texts += [" ".join(prose(seed, 120)) for seed in range(2, 20)]
    docs = documents(spark, texts)
    got = {r.doc_id: r for r in near.near_duplicates(docs.union(docs.limit(3))).collect()}
    sets = [shingles(text) for text in texts]
    links = {i: {j for j in range(len(texts)) if i != j and sets[i] and sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in range(len(texts))}
    assert {i: r.n_links for i, r in got.items()} == {i: len(x) for i, x in links.items()}
    for i in links:
        group, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - group
            group |= new
            todo += new
        assert got[i].class_id == min(group)
    kept = near.keep_one_of_each(docs, near.near_duplicates(docs))
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {r.class_id for r in got.values()}
    assert near.near_duplicates(docs.limit(0)).count() == 0


def test_pruning_keeps_pairs_at_the_threshold():
    assert near.fewest_matches(16, 0.8, 1e-4) < near.fewest_matches(96, 0.8, 1e-4) < 0.8 * 96


def test_shared_passages_are_found_whole(spark):
    passage = prose(100, 120)
    texts = [" ".join([*prose(i, 80), *passage, *prose(50 + i, 40)]) for i in range(4)]
    texts += [" ".join([*prose(30, 100), *passage[:45]]), None, "", "short", " ".join(prose(31, 500))]
    got = {(r.doc_id, r.start_word, r.end_word) for r in repeated_passages(documents(spark, texts)).collect()}
    assert got == {(i, 80, 200) for i in range(4)}


def test_copies_of_a_whole_text_and_an_empty_table(spark):
    text = " ".join(prose(7, 60))
    docs = documents(spark, [text, text, " ".join(prose(8, 60))])
    assert {(r.doc_id, r.start_word, r.end_word) for r in repeated_passages(docs).collect()} == {(0, 0, 60), (1, 0, 60)}
    assert repeated_passages(docs.limit(0)).count() == 0


def covered_by_repeats(texts, min_words=50):
    """Words in windows of ``min_words`` that occur at two places."""
    places = {}
    for i, text in enumerate(texts):
        words = (text or "").split()
        for at in range(len(words) - min_words + 1):
            places.setdefault(tuple(words[at : at + min_words]), []).append((i, at))
    return {(i, at + k) for found in places.values() if len(found) > 1 for i, at in found for k in range(min_words)}


def test_all_repeated_windows_are_found(spark):
    phrases = [prose(500, 30), prose(501, 40)]
    passages = [[*prose(600 + i, 30 - 10 * (i % 2)), *phrases[i % 2]] for i in range(30)]  # 60 words that end in a frequent phrase
    texts = [" ".join([*prose(700 + i, 30), *passages[i % 30], *prose(800 + i, 25)]) for i in range(60)]
    texts += [" ".join([*prose(1000 + i, 20), *phrases[i % 2], *prose(1500 + i, 20)]) for i in range(300)]
    texts += ["once more " * 60, "a b c " * 20, "again " * 52, " ".join(passages[0][:49]), None, ""]
    found = repeated_passages(documents(spark, texts).withColumn("window", F.lit("clash")).withColumn("at", F.lit("clash"))).collect()
    assert {(r.doc_id, k) for r in found for k in range(r.start_word, r.end_word)} == covered_by_repeats(texts)


def later_lines(texts, min_words=50):
    """Lines in the shortest runs of ``min_words`` words that stood earlier."""
    seen, found = set(), {}
    for i, text in enumerate(texts):
        lines = [" ".join(line.split(" ")) for line in map(str.strip, (text or "").split("\n")) if line]
        for at in range(len(lines)):
            stop, n = at, 0
            while stop < len(lines) and n < min_words:
                n, stop = n + len(lines[stop].split()), stop + 1
            if n >= min_words:
                if tuple(lines[at:stop]) in seen:
                    found.setdefault(i, set()).update(range(at, stop))
                seen.add(tuple(lines[at:stop]))
    return {i: sorted(lines) for i, lines in found.items()}


def test_later_runs_of_lines_go(spark):
    rng = random.Random(4)
    runs = [[" ".join(prose(100 * i + k, rng.choice([1, 3, 12, 26, 60]))) for k in range(rng.randint(1, 7))] for i in range(40)]
    texts = ["\n".join(["}", "}", *rng.choice(runs), f"only {i}", "", *(f"  {line} " for line in rng.choice(runs)), "}", "}"]) for i in range(150)]
    texts += [None, "", "\n\n", "\n".join(runs[0] * 3), "word " * 60, "word " * 60]
    docs = documents(spark, texts)
    want = later_lines(texts)
    assert {r.doc_id: r.lines for r in repeated_lines(docs.union(docs.limit(9))).collect()} == want and len(want) > 50
    left = {r.doc_id: r.text for r in without_repeated_lines(docs.withColumn("drop", F.lit(1)).withColumn("lines", F.lit(2))).collect()}
    for i, text in enumerate(texts):
        if i in want:
            filled = [at for at, line in enumerate(text.split("\n")) if line.strip()]
            gone = {filled[at] for at in want[i]}
            text = "\n".join(line for at, line in enumerate(text.split("\n")) if at not in gone)
        assert left[i] == text
    assert without_repeated_lines(docs.limit(0)).collect() == []


def test_short_runs_stay(spark):
    texts = ["a\nb\nc\n}\n}\nx", "a\nb\nc\n}\n}\ny", " ".join(prose(3, 49)), " ".join(prose(3, 49)) + "\nmore"]  # 49 words, then 50
    assert repeated_lines(documents(spark, texts)).collect() == []
