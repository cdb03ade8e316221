"""Delay curves, review words and calibration against plain computations."""

import datetime as dt
import random
import re
import unicodedata

import pytest

from returnscope.operators import features, patterns
from returnscope.plans import patterns as plans

NOW = dt.datetime(2026, 7, 15)


def test_delay_curve_equals_the_definition(spark):
    rng, orders = random.Random(1), []
    for i in range(300):
        placed = rng.choice((None, NOW + dt.timedelta(hours=5), *[NOW - dt.timedelta(days=rng.randrange(60), seconds=rng.randrange(86400))] * 8))
        event = rng.choice((True, False, None))
        back = (placed or NOW) + dt.timedelta(hours=rng.randrange(-10, 900)) if event and rng.random() < 0.9 else None
        orders.append((rng.choice("ab"), placed, event, back))
    table = spark.createDataFrame(orders, "organization_id string, order_date timestamp, return_event boolean, return_date timestamp")
    found = {(r.organization_id, r.delay_days): (r.n_at_risk, r.n_returns, pytest.approx(r.returned_share)) for r in patterns.return_delay_curve(table).collect()}
    expected = {}
    for org in "ab":
        seen = []
        for _, placed, event, back in (o for o in orders if o[0] == org and o[1] and o[1] <= NOW):
            if not event or (back and back >= placed):
                returned = bool(event and back <= NOW)
                seen.append((((back if returned else NOW) - placed).days, returned))
        left = 1.0
        for day in sorted({d for d, returned in seen if returned}):
            at_risk, returns = sum(d >= day for d, _ in seen), sum(d == day and r for d, r in seen)
            left *= 1 - returns / at_risk
            expected[org, day] = (at_risk, returns, 1 - left)
    assert found == expected


def test_review_words_equal_the_definition(spark):
    texts = ["Too SMALL, too small", "größe 12 passt", "café n'est", "café", None, "", "123 !", "broken broken"]
    rng = random.Random(2)
    lines = [(rng.choice("ab"), rng.choice((None, *map(str, range(60)))), rng.choice(texts)) for _ in range(400)]
    outcomes = {(o, i): rng.choice((True, False, False, None)) for o in "ab" for i in (None, *map(str, range(60)))}
    supervised = spark.createDataFrame([(o, i, y) for (o, i), y in outcomes.items()], "organization_id string, order_id string, return_event boolean")
    table = spark.createDataFrame(lines, "organization_id string, order_id string, review_text string")
    found = {(r.organization_id, r.word): (r.n_orders, r.n_returned, r.baseline_return_rate) for r in patterns.return_review_words(table, supervised, 5).collect()}
    said = {}
    for org, order, text in lines:
        marked = "".join("m" if unicodedata.category(c)[0] == "M" else "l" if c.isalpha() else " " for c in text or "")
        words = {text[m.start() : m.end()].lower() for m in re.finditer("l[lm]*", marked)}
        if words and outcomes[org, order] is not None:
            said.setdefault((org, order), set()).update(words)
    expected = {}
    for org in "ab":
        own = {k: w for k, w in said.items() if k[0] == org}
        for word in set().union(*own.values()):
            has, lacks = [k for k, w in own.items() if word in w], [k for k, w in own.items() if word not in w]
            if len(has) >= 5 and lacks:
                expected[org, word] = (len(has), sum(outcomes[k] for k in has), sum(outcomes[k] for k in lacks) / len(lacks))
    assert found == expected and len(found) > 8


def test_calibration_is_the_rising_function_of_least_squares(spark):
    rng = random.Random(3)
    rows = [(org, round(rng.random() * 3, 2) / 3, None) for org in "ab" for _ in range(400)]
    rows = [(o, s, rng.random() < s * 0.8) for o, s, _ in rows]
    scored = spark.createDataFrame([*rows, ("c", None, True)], "organization_id string, score double, y boolean")
    calibration = patterns.fit_calibration(scored)
    asked = spark.createDataFrame([*rows, ("a", -1.0, None), ("a", 9.0, None), ("none", 0.5, None)], scored.schema)
    found = {(r.organization_id, r.score): r.probability for r in patterns.calibrated(asked, calibration).collect()}
    for org in "ab":
        scores = sorted({s for o, s, _ in rows if o == org})
        sums = [(sum(y for o, t, y in rows if o == org and t == s), sum(o == org and t == s for o, t, _ in rows)) for s in scores]
        rate = lambda a, b: sum(r for r, _ in sums[a:b]) / sum(n for _, n in sums[a:b])
        for k, s in enumerate(scores):  # the greatest of the least means around each score
            assert found[org, s] == pytest.approx(max(min(rate(a, b) for b in range(k + 1, len(scores) + 1)) for a in range(k + 1)))
    assert found["a", -1.0] == min(p for (o, _), p in found.items() if o == "a") and found["a", 9.0] == max(p for (o, _), p in found.items() if o == "a")
    assert not any(o in ("c", "none") for o, _ in found)


def test_calibration_takes_the_history_of_all_orders_once(spark, sf0001, monkeypatch):
    calls, found = [], features.historical_return_rates
    monkeypatch.setattr(features, "historical_return_rates", lambda *a, **k: calls.append(1) or found(*a, **k))
    assert plans.calibrated_return_probability(spark, sf0001).columns == ["organization_id", "order_id", "score", "probability", "return_event"]
    assert len(calls) == 1
