"""Toxic passages: the segment scan against brute force, and learning from made-up insults."""

import itertools
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from returnscope.llm import toxicity


def maximal_segments(scores):
    """By definition: the highest segment (the shortest of equals), then the same to its left and right."""
    spans = [(sum(scores[a:b]), a - b, a, b) for a, b in itertools.combinations(range(len(scores) + 1), 2)]
    best = max(spans, default=(0,))
    if best[0] <= 0:
        return []
    _, _, a, b = best
    return maximal_segments(scores[:a]) + [(a, b, best[0])] + [(a_ + b, b_ + b, t) for a_, b_, t in maximal_segments(scores[b:])]


def test_segments_equal_their_definition():
    rng = random.Random(3)
    for _ in range(300):
        # Powers of two have distinct sums, so no two segments tie.
        sizes = rng.sample(range(12), rng.randint(0, 9))
        scores = [rng.choice((-1, 1)) * 2**k for k in sizes]
        assert toxicity.segments(np.array(scores, float)) == maximal_segments(scores)


def test_log_odds_stay_finite_for_words_of_toxic_texts_alone():
    counts = pd.DataFrame([("gruxelion"[:k], 9000, 0) for k in range(1, 10)] + [("a", 0, 9000)], columns=["token", "toxic", "clean"])
    odds = toxicity.log_odds(counts, 9000, 9000)
    assert 10 < max(odds.values()) < 20 and odds["a"] < -5


@pytest.fixture(scope="module")
def taught(spark):
    # Made-up words: texts labelled toxic hold inflected forms of two invented insults.
    rng = random.Random(7)
    plain = ["".join(rng.choices("abdeilmnorst", k=rng.randint(2, 8))) for _ in range(400)]
    rows, labels = [], []
    for i in range(600):
        words = rng.choices(plain, k=rng.randint(30, 120))
        if i % 5 == 0:
            for _ in range(6):
                words[rng.randrange(len(words))] = rng.choice(("Gruxel", "vozkap")) + "".join(rng.choices("aeiou", k=2))
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 5 == 0)))
    documents = spark.createDataFrame(rows, "id bigint, text string")
    marks = spark.createDataFrame([*labels, (None, 1), (0, 1), (3, None), (4, 7), (10**6, 1)], "id bigint, toxic int")
    return documents, marks, toxicity.train(documents, marks.where("id < 400 or id is null"), "id", "text", "toxic")


def test_toxic_texts_stand_out_and_clean_ones_stay(spark, taught):
    documents, marks, model = taught
    found = documents.where("id >= 400").select("id", toxicity.score_texts(F.col("text"), model, spark).alias("s")).collect()
    flagged = {r.id for r in found if r.s.score >= 0.7}
    toxic = {r.id for r in found if r.id % 5 == 0}
    assert len(flagged & toxic) >= 0.9 * len(toxic) and not flagged - toxic


def test_passages_hold_the_insults(spark, taught):
    model = taught[2]
    calm = "der " * 200
    text = f"{calm}Gruxelae, vozkapio gruxeluu VOZKAPEE! {calm}"
    score, passages = toxicity.Scanner(model).judge(text)
    assert score > 0.7 and [text[a:b] for a, b in passages] == ["Gruxelae, vozkapio gruxeluu VOZKAPEE"]


def test_texts_without_evidence_get_the_lowest_score(spark, taught):
    model = taught[2]
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "½ 12 !"), (4, "a " * 300_000), (4, "gruxelaa")], "id int, text string")
    found = rows.select("id", toxicity.score_texts(F.col("text"), model, spark).alias("s")).collect()
    lowest = model.probability(0.0)
    assert [r.s.score for r in found[:4]] == [lowest] * 4 and all(not r.s.passages for r in found[:4])
    assert 0 <= lowest < 0.5 and len(found) == 5


def test_labels_of_one_kind_or_none_teach_a_constant(spark):
    documents = spark.createDataFrame([(i, "some text") for i in range(40)], "id bigint, text string")
    marks = documents.select("id", F.lit(0).alias("toxic"))
    for labels, expected in ((marks, 0.0), (marks.limit(0), 0.0), (marks.withColumn("toxic", F.lit(1)), 1.0)):
        model = toxicity.train(documents, labels, "id", "text", "toxic")
        assert toxicity.Scanner(model).judge("some text")[0] == pytest.approx(expected, abs=1e-6)
    empty = documents.limit(0).select(toxicity.score_texts(F.col("text"), model, spark).alias("s"))
    assert empty.count() == 0
