"""Stages of the corpus pipeline on documents made up for the test."""

import random

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from returnscope.llm import packing

DOCUMENTS = "doc_id bigint, text string, source string"


def test_mixing_keeps_all_documents_in_order(spark):
    rows = [(i, "x" * 5000, "ab"[i % 5 == 0]) for i in range(400)] + [(900, "short", None)]
    found = corpus_pipeline.mixed(spark, spark.createDataFrame(rows, DOCUMENTS), "").collect()
    assert sorted(r.doc_id for r in found) == sorted(r[0] for r in rows)
    assert [r.mix_slot for r in found] == sorted(r.mix_slot for r in found)


def test_one_document_of_every_group_stays(spark):
    draw = random.Random(6)
    a, b, c, d, e = (" ".join(f"w{draw.randint(0, 9999)}" for _ in range(80)) for _ in range(5))
    rows = [(1, a), (2, a), (2, b), (3, c), (3, d), (3, d), (None, e), (None, e), (None, a), (None, None), (7, "")]
    frame = spark.createDataFrame([(i, t, "s") for i, t in rows], DOCUMENTS)
    found = [(r.doc_id, r.text) for r in corpus_pipeline.distinct(spark, frame, "").collect()]
    assert len(found) == 6 and set(found) == {(1, a), (2, b), (3, c), (3, d), (None, e), (7, "")}


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up texts in two made-up languages, with columns named like those that the stages add."""
    draw = random.Random(8)
    words = {"aa": ["".join(draw.choices("abcde", k=5)) for _ in range(300)], "zz": ["".join(draw.choices("vwxyz", k=5)) for _ in range(300)]}
    rows = []
    for i in range(300):
        lang = ("aa", "zz")[i % 2]
        rows.append((i, " ".join(draw.choices(words[lang], k=90)), lang if i % 3 else None, "big" if i % 4 else "small"))
    rows += [(900, "1 2 3", "aa", "big"), (901, None, None, None), (902, "too short", "aa", "big"), (903, rows[0][1], "aa", "big")]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    clashes = ("found", "kept", "n_words", "mix_slot", "piece", "component_id", "limits", "fingerprint", "__size")
    return frame.withColumns({c: F.lit(f"own {c}") for c in clashes}), {i: ("aa", "zz")[i % 2] for i in range(300)}


def test_unlabelled_documents_get_their_language(spark, corpus):
    docs, languages = corpus
    found = corpus_pipeline.identified(spark, docs, "")
    assert found.columns == docs.columns and {r.found for r in found.collect()} == {"own found"}
    lang = {r.doc_id: r.lang for r in found.collect()}
    assert lang.keys() == languages.keys() | {902, 903} and all(lang[i] == x for i, x in languages.items())


def test_stages_follow_each_other_on_clashing_columns(spark, corpus):
    docs, _ = corpus
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, "")
        assert docs.columns == corpus[0].columns and {r.kept for r in docs.select("kept").collect()} == {"own kept"}, name
    ids = {r.doc_id for r in docs.collect()}
    assert ids == set(range(300))
    mixed = corpus_pipeline.mixed(spark, docs, "")
    slots = {r.doc_id: r.mix_slot for r in mixed.collect()}
    assert slots.keys() == ids and set(mixed.columns) == set(docs.columns)
    assert {r.doc_id for r in corpus_pipeline.packed(spark, mixed, "").collect()} == ids


def test_sequences_follow_the_mixture(spark):
    pieces = spark.createDataFrame([(i, 0, 900, i, i // 10) for i in range(400)], "doc_id bigint, piece int, length bigint, ids_crc32 bigint, slot bigint")
    packed = packing.pack(pieces, "doc_id", max_tokens=2000, group_pieces=50, slot_col="slot").toPandas()
    first, last = packed.groupby(packed["sequence_id"] // 2**32)["slot"].agg(["min", "max"]).T.to_numpy()
    assert len(first) == 8 and (first[1:] > last[:-1]).all()
