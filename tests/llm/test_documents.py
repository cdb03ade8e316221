"""Language, quality, licence and mixing operators on texts made up for the test."""

import random
import re
import time
from collections import Counter

from pyspark.sql import functions as F

from returnscope.llm import language, licenses, mixing, quality

WORDS = {
    "en": "the of and with house water small before under river think morning".split(),
    "de": "der und nicht mit haus wasser klein schön über fluss denken morgen".split(),
    "fr": "le et pas avec maison eau petit été dans fleuve penser matin".split(),
}


def sentence(lang, n, draw):
    return " ".join(draw.choice(WORDS[lang]) for _ in range(n))


def test_languages_of_held_out_texts(spark):
    draw = random.Random(1)
    rows = [(i, sentence(lang, 12, draw), lang, 0.5) for i, lang in enumerate(["en", "de", "fr"] * 60)]
    rows += [(900, None, "en", 0.5), (901, "12 ... !", "de", 0.5), (902, "", None, 0.5), (None, "the house", "en", 0.5)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, score double")
    model = language.train(frame.where(language.teaches("doc_id")), "doc_id", "text", "lang", per_language=30)
    found = frame.select("doc_id", "lang", (~language.teaches("doc_id")).alias("held"), language.identify(F.col("text"), model, spark).alias("p")).collect()
    held = [r for r in found if r.held and r.doc_id is not None and r.doc_id < 900]
    assert len(held) > 20 and all(r.p.lang_pred == r.lang and 0 <= r.p.score <= 1 for r in held)
    assert {r.p.lang_pred for r in found if r.doc_id in (900, 901, 902)} == {"und"}
    nothing = language.train(frame.limit(0), "doc_id", "text", "lang")
    assert nothing.predict("the house")[0] == "und"
    for n in (2, 3, 5, 9, 30):
        codes = language.codewords(n)
        assert len({tuple(c) for c in codes.tolist()}) == n and (abs(codes.sum(axis=0)) < n).all()


def reference_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows, covered = Counter(zip(words, words[1:], words[2:])), set()
    for i in range(len(words) - 2):
        if windows[tuple(words[i : i + 3])] > 1:
            covered |= {i, i + 1, i + 2}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_measures_and_limits(spark):
    draw = random.Random(2)
    texts = [None, "", "a", "a b", "a a a a", "a b c a b c d", "x\n\nx\n \r\ny\x0bz é日", "a|b <c>\n#"]
    texts += [" ".join(draw.choice("abcd") for _ in range(draw.randint(0, 30))) for _ in range(60)]
    clean = [" ".join(f"{draw.choice('abcdefgh')}{draw.randint(0, 99999)}" for _ in range(80)) for _ in range(300)]
    rows = [(i, t, "en", "s", 1) for i, t in enumerate(texts + clean)] + [(9000, re.sub(" ", "*** ", clean[0]), "en", None, 1)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_words int")
    found = {r.doc_id: r for r in quality.judged(quality.measured(frame, "text"), "lang", "source").collect()}
    assert len(found) == len(rows)
    for i, text in enumerate(texts):
        assert tuple(found[i][c] for c in quality.MEASURES) == reference_measures(text), repr(text)
        assert found[i].base_failed and not found[i].kept
    assert all(found[len(texts) + i].kept for i in range(len(clean)))
    assert not found[9000].kept and not found[9000].base_failed
    assert quality.judged(quality.measured(frame.limit(0), "text"), "lang", "source").count() == 0


def test_labelled_junk_goes_and_clean_texts_stay(spark, sf001):
    documents, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    rows = quality.measured(documents.join(labels.select("doc_id", "quality"), "doc_id", "left"), "text").drop("text").cache()
    found = quality.judged(rows, "lang", "source").where("not base_failed").groupBy("quality").agg(F.count("*").alias("n"), F.count_if("kept").alias("kept"))
    n = {r.quality: (r.n, r.kept) for r in found.collect()}
    assert n[0][0] > 10 and n[0][1] == 0
    assert n[1][0] > 100 and n[1][1] == n[1][0]


def test_limits_follow_a_source_rich_in_symbols(spark):
    # Texts made up for the test: tables with about one bar for every two words, prose, and a menu among the prose.
    draw = random.Random(4)
    text = lambda bars: " ".join(f"{draw.choice('abcdefgh')}{draw.randint(0, 99999)}" + "|" * (draw.random() < bars) for _ in range(100))
    rows = [(i, text(0.5), "en", "tables") for i in range(300)] + [(1000 + i, text(0), "en", "prose") for i in range(300)] + [(2000, text(0.5), "en", "prose")]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    gone = quality.judged(quality.measured(frame, "text"), "lang", "source").where("not kept")
    assert [r.doc_id for r in gone.collect()] == [2000]


def test_license_statements(spark):
    texts = [
        "Some words.\nReleased under the MIT License.\nMore", "This work is licensed under the GNU General Public License, version 3.",
        "A fishing licence costs ten pounds.", None, "", "Licensed under CC BY-NC 4.0.", "Permission to leave was given to everyone",
    ]
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, license string")
    found = {(r.doc_id, r.paragraph, r.license) for r in licenses.license_statements(frame, "doc_id", "text").collect()}
    assert found == {(0, 1, "MIT"), (1, 0, "GPL-3.0"), (5, 0, "CC-BY-NC-4.0")}
    assert all(re.search(licenses.CUE, t) for v in licenses.TEMPLATES.values() for t in v)


def test_official_notices_count_wrapped_and_unwrapped(spark):
    gnu = "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU {}General Public License as published by\nthe Free Software Foundation, either version {} of the License, or\n(at your option) any later version."
    notices = {
        "GPL-3.0": gnu.format("", 3),
        "GPL-2.0": gnu.format("", 2),
        "LGPL": "This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General Public\nLicense as published by the Free Software Foundation; either\nversion 2.1 of the License, or (at your option) any later version.",
        "BSD": "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:",
        "MIT": "This package is distributed\nunder the MIT license.",
    }
    texts = [(k, f"A tool for tables.\n\n{x}\n\nIt reads files.") for k, v in notices.items() for x in (v, v.replace("\n", " "))]
    texts.append(("MIT", "Released under the MIT License.\nReleased under the MIT License."))
    frame = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(texts)], "doc_id bigint, text string")
    found = sorted((r.doc_id, r.license) for r in licenses.license_statements(frame, "doc_id", "text").collect())
    assert found == [(i, k) for i, (k, _) in enumerate(texts)] + [(len(texts) - 1, "MIT")]


def test_license_scan_of_a_long_text_takes_no_longer_than_its_lines(spark):
    # A handbook made up for the test, in which every line speaks of a licence and only the last grants one.
    draw = random.Random(5)
    lines = [" ".join(["The fishing licence", *(draw.choice(WORDS["en"]) for _ in range(60))]) for _ in range(4000)]
    frame = spark.createDataFrame([(1, "\n".join([*lines, "", "Released under the MIT License."]))], "doc_id bigint, text string")
    start = time.monotonic()
    found = [(r.doc_id, r.paragraph, r.license, r.similarity) for r in licenses.license_statements(frame, "doc_id", "text").collect()]
    assert found == [(1, 4001, "MIT", 1.0)]
    assert time.monotonic() - start < 120


def test_schedule_stays_within_a_block():
    parts = mixing.whole_parts({"a": 0.52, "b": 0.3, None: 0.11, "c": 0.07}, 500)
    seen = Counter()
    for slot, (name, k) in enumerate(mixing.pfair_slots(parts), 1):
        assert seen[name] == k
        seen[name] += 1
        assert all(abs(seen[s] - slot * n / 500) < 1 for s, n in parts.items())
    assert seen == parts


def test_mixture_keeps_every_row_and_meets_the_weights(spark):
    rows = [(i, "x" * 100, "a" if i % 4 else None, 3) for i in range(4000)] + [(5000, None, "a", 3), (5000, None, "a", 3)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, source string, mix_slot int")
    found = mixing.mixed(frame, "doc_id", "text", "source", weights={"a": 1, None: 1}, block_bytes=1000, period=100).toPandas()
    assert len(found) == len(rows)
    taken = found[found["in_mix"]]
    assert abs(taken["source"].isna().mean() - 0.5) < 0.02 and taken["source"].isna().sum() > 950
    assert mixing.mixed(frame.limit(0), "doc_id", "text", "source").count() == 0


def test_no_small_source_ends_the_mixture(spark):
    seen, left = Counter(), {"big": 300, "mid": 100, "tiny": 1}
    weights = {"big": 2, "mid": 1, "tiny": 1}
    for slot, (name, k) in enumerate(mixing.pfair_slots(left, weights), 1):
        assert seen[name] == k
        seen[name] += 1
        if 4 <= slot < 300:
            assert abs(seen["big"] - 2 - (slot - 4) * 2 / 3) < 1
    assert seen == left
    rows = [(i, "x" * 100, "ab"[i % 3 == 0]) for i in range(3000)] + [(5000, "short", None)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    found = mixing.mixed(frame, "doc_id", "text", "source", block_bytes=1000).toPandas()
    assert len(found) == len(rows) and found["in_mix"].all()
    blocks = found.groupby(["source", "mix_block"], dropna=False)["mix_slot"].agg(["min", "max"])
    assert (blocks["min"] == blocks["max"]).all() and sorted(blocks["min"]) == list(range(301))


def test_every_web_domain_may_be_a_source(spark):
    frame = spark.range(12_000).selectExpr("id AS doc_id", "'some words' AS text", "concat('site', id % 10500, '.example') AS source")
    found = mixing.mixed(frame, "doc_id", "text", "source")
    assert found.agg(F.count("*"), F.countDistinct("mix_slot"), F.max("mix_slot")).first()[:] == (12_000, 10_500, 10_499)


def test_number_signs_are_no_letters(spark):
    rows = spark.createDataFrame([(i, "ein kleiner Text", "de") for i in range(20)], "id bigint, text string, lang string")
    model = language.train(rows, "id", "text", "lang")
    assert [model.predict(t)[0] for t in ("½ ² ③", "½ x", "éa", "12 _")] == ["und", "de", "de", "und"]


def test_quality_limits_change_smoothly_with_the_size_of_a_group(spark):
    sizes = {"few": 199, "more": 200, "many": 1000, "plain": 20_000}
    sources = F.explode(F.array(*[F.struct(F.lit(k).alias("source"), F.lit(n).alias("n")) for k, n in sizes.items()]))
    rows = spark.range(1).select(sources.alias("s")).select("s.source", F.explode(F.sequence(F.lit(1), F.col("s.n"))).alias("doc_id"))
    symbols = F.when(F.col("source") == "plain", 0).otherwise(100)
    rows = rows.select("source", F.lit("en").alias("lang"), F.lit(100).alias("n_words"), F.lit(500).alias("word_chars"), symbols.alias("n_symbols"), *[F.lit(0).alias(c) for c in ("n_dup_lines", "n_repeat_words")])
    high = {r.source: r.limits.symbols_per_word_high for r in quality.limits(rows, "lang", "source").collect()}
    assert abs(high["few"] - high["more"]) < 0.01
    assert high["plain"] < high["few"] < high["many"]
