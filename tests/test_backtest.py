"""Which orders a monthly model may learn from, against the rule applied order by order."""

import datetime as dt
import random

from returnscope.plans.backtest import monthly_examples


def test_models_learn_only_from_what_was_known(spark):
    rng, day = random.Random(9), dt.timedelta(days=1)
    start = dt.datetime(2025, 1, 1)
    orders = []
    for i in range(200):
        placed = start + rng.randrange(0, 330) * day + rng.choice((0, 3600, 86399)) * dt.timedelta(seconds=1)
        returned = rng.choice((True, False, None))
        back = placed + rng.choice((-1, 0, 5, 45)) * day if returned and rng.random() < 0.9 else None
        orders.append(("a" if i % 3 else "b", f"o{i}", placed, returned, back))
    orders += [("a", "late", dt.datetime(2026, 7, 10), False, None), ("a", "undated", None, True, None)]
    table = spark.createDataFrame(orders, "organization_id string, order_id string, order_date timestamp, return_event boolean, return_date timestamp")
    scored, taught = monthly_examples(table)
    settled = [o for o in orders if o[2] and o[3] is not None and o[1] != "late"]
    month = lambda t: dt.date(t.year, t.month, 1)
    assert {(r.order_id, r.month_start) for r in scored.collect()} == {(o[1], month(o[2])) for o in settled}
    expected = set()
    for org, order, placed, returned, back in settled:
        known = back if returned and back and back >= placed else placed + 30 * day if not returned else None
        for first in {month(o[2]) for o in settled if o[0] == org}:
            at = dt.datetime(first.year, first.month, 1)
            if known and placed <= at - 30 * day and known < at:
                expected.add((order, first))
    assert {(r.order_id, r.month_start) for r in taught.collect()} == expected
