"""Token counts, token files and packed sequences against the tokenizer library used directly."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from made_up_text import documents
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from visitlog.llm.sequence_packing import OpenSequences, pack_sequences
from visitlog.llm.token_counts import count_tokens
from visitlog.llm.token_files import read_token_files, write_token_files
from visitlog.llm.word_encoder import id_encoder

FOLDER = os.environ["TOKENIZER_DIR"]
# made-up texts: empty, white space, other scripts, special strings, long and repeated ones
TEXTS = [None, "", " \n\t ", "It's  a\ttest,\nisn't it?", "<|endoftext|> inside <|endoftext|>", "naïve 漢字 ٣ İΣ é ́x", "a" * 5000,
         "the quick brown fox " * 2000, "same text", "same text", "\x1c odd \x85 space here \r\n"]


def ids(name, text):
    return Tokenizer.from_file(os.path.join(FOLDER, name)).encode(text or "", add_special_tokens=False).ids


def crc(numbers):
    return zlib.crc32(np.array(numbers, dtype="<u4").tobytes())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_give_the_ids_of_the_whole_text(name):
    encode = id_encoder(os.path.join(FOLDER, name), np.dtype("<u4"))
    assert [list(np.frombuffer(x, "<u4")) for x in encode(TEXTS)] == [ids(name, text) for text in TEXTS]


def test_counts(spark):
    docs = documents(spark, TEXTS).withColumn("n_tokens", F.lit("clashing name"))
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(docs, os.path.join(FOLDER, "byte_bpe_50k.json"), 512).collect()}
    for i, text in enumerate(TEXTS):
        n = len(ids("byte_bpe_50k.json", text))
        assert got[i] == (len((text or "").encode()), n, n > 512)
    assert count_tokens(docs.limit(0), os.path.join(FOLDER, "byte_bpe_50k.json"), 512).count() == 0


def test_files_hold_all_ids_in_order(spark, workdir):
    write_token_files(documents(spark, TEXTS).repartition(5), os.path.join(FOLDER, "word_bpe_49k.json"), f"{workdir}/tokens", end_id=2)
    got = read_token_files(spark, f"{workdir}/tokens").orderBy("doc_id").collect()
    start = 0
    for row, text in zip(got, TEXTS, strict=True):
        own = [*ids("word_bpe_49k.json", text), 2]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(own), crc(own))
        start += len(own)


def test_documents_without_an_id_come_first(spark, workdir):
    docs = documents(spark, TEXTS[3:6]).withColumn("doc_id", F.when(F.col("doc_id") != 1, F.col("doc_id")))
    write_token_files(docs, os.path.join(FOLDER, "word_bpe_49k.json"), f"{workdir}/tokens", end_id=2)
    got = read_token_files(spark, f"{workdir}/tokens").orderBy("start").collect()
    assert [(r.doc_id, r.ids_crc32) for r in got] == [(i, crc([*ids("word_bpe_49k.json", TEXTS[3 + at]), 2])) for i, at in ((None, 1), (0, 0), (2, 2))]


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_folders_are_found_with_and_without_a_scheme(spark, workdir, scheme):
    write_token_files(documents(spark, TEXTS[:3]), os.path.join(FOLDER, "word_bpe_49k.json"), f"{scheme}{workdir}/a folder", end_id=2)
    assert read_token_files(spark, f"{workdir}/a folder").count() == 3
    assert any(name.endswith(".ids") for name in os.listdir(f"{workdir}/a folder"))


def test_files_of_an_empty_table(spark, workdir):
    write_token_files(documents(spark, TEXTS).limit(0), os.path.join(FOLDER, "word_bpe_49k.json"), f"{workdir}/none", end_id=2)
    assert read_token_files(spark, f"{workdir}/none").count() == 0


def test_packing_places_every_token_once(spark):
    rows = pack_sequences(documents(spark, TEXTS), os.path.join(FOLDER, "word_bpe_49k.json"), 64, end_id=0).collect()
    for i, text in enumerate(TEXTS):
        own = [*ids("word_bpe_49k.json", text), 0]
        pieces = sorted((r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == i)
        assert pieces == [(k, at, len(own[at : at + 64]), crc(own[at : at + 64])) for k, at in enumerate(range(0, len(own), 64))]
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        places.sort()
        assert [at for at, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 64


def test_many_small_tasks_fill_their_sequences(spark):
    texts = [" ".join(["word"] * (1 + 37 * i % 200)) for i in range(600)]
    docs = documents(spark, texts).withColumn("sequence_id", F.lit("clash")).repartition(150)
    rows = pack_sequences(docs, os.path.join(FOLDER, "word_bpe_49k.json"), 256, end_id=0).collect()
    assert len({r.sequence_id for r in rows}) <= 1.01 * sum(r.length for r in rows) / 256 + 1
    assert pack_sequences(docs.limit(0), os.path.join(FOLDER, "word_bpe_49k.json"), 256, end_id=0).count() == 0


def test_fullest_sequence_closes_first():
    open_ = OpenSequences(capacity=10, most_open=2, first_id=0)
    assert [open_.place(n) for n in (6, 7)] == [(0, 0), (1, 0)]
    assert open_.place(3) == (1, 7)  # best fit fills sequence 1, which closes
    assert open_.place(8) == (2, 0)
    assert open_.place(9) == (3, 0)  # two are open: sequence 2, the fullest, closes
    assert open_.place(4) == (0, 6)
