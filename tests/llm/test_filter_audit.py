"""The filter audit against running the filters one after another."""

import random
import re
from collections import Counter
from itertools import permutations

from returnscope.llm.filter_audit import FILTERS, filter_orders

CHECKS = {
    "A": lambda text, words: len(words) < 200,
    "B": lambda text, words: 100 * len(set(words)) < 50 * len(words),
    "C": lambda text, words: 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
    "D": lambda text, words: bool(re.search(r"[#$%&*|]", text)),
}


def run_filters(documents, labels):
    good = {i for i, quality, _ in labels if i is not None and quality == 1}
    toxic = {i for i, _, mark in labels if i is not None and mark == 1}
    parts = {}
    for i, text, part in documents:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {f for f, check in CHECKS.items() if check(text, words)}
        if i is not None and any(j is not None and j < i and (other or "") == text for j, other, _ in documents):
            fails.add("E")
        parts.setdefault(part or "", []).append((i, fails))
    for part, rows in parts.items():
        steps, removed = [], Counter()
        for order in permutations(FILTERS):
            left = rows
            for step, f in enumerate(order, 1):
                here, before = [r for r in left if f in r[1]], len([r for r in rows if f in r[1]])
                left = [r for r in left if f not in r[1]]
                removed[f] += len(here)
                ids = [i for i, _ in here]
                steps.append((f, (part, "".join(order), step, len(left), len(here), before - len(here) - sum(f in r[1] for r in left),
                                  sum(r[1] == {f} for r in rows), sum(i in good for i in ids), sum(i in toxic for i in ids))))
        yield from ((*row, removed[f]) for f, row in steps)


def test_audit_equals_running_the_filters(spark):
    rng = random.Random(2)
    texts = [None, "", " \n\t", "é" * 50, "THE " * 300, "a b # c", "x\x85y\xa0z " * 150]
    texts += [" ".join(rng.choices("one two three Four FIVE six | sev́en".split() + [str(k) for k in range(rng.choice((5, 900)))], k=rng.choice((20, 260)))) for _ in range(25)]
    documents = [(i * 3 % 101, rng.choice(texts), rng.choice((None, "", "de", "en"))) for i in range(90)]
    documents += [(None, "a b # c", "de"), (None, "a b # c", "de"), documents[4], documents[4], (1 << 60, "alone", "fr")]
    labels = [(i, rng.choice((None, 0, 1)), rng.choice((None, 0, 1))) for i in range(0, 101, 2)]
    labels += [(0, 1, 1), (0, 1, 1), (None, 1, 1)]
    table = spark.createDataFrame(documents, "doc_id bigint, text string, lang string").selectExpr("*", "1 as n", "'x' as part", "2 as mask", "true as good")
    marks = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    found = filter_orders(table, marks, "doc_id", "text", "lang")
    assert sorted(map(tuple, found.collect())) == sorted(run_filters(documents, labels))
    assert filter_orders(table.limit(0), marks, "doc_id", "text", "lang").count() == 0
