"""As-of features against brute force, and the leakage laws."""

import datetime as dt
import random

from pyspark.sql import functions as F

from returnscope.operators import features, patterns, split, windows
from returnscope.plans import insights, modeling, orders
from returnscope.schema import ORDER_LINE_SCHEMA

ORG = "org_test"


def orders_frame(spark, rows):
    full = []
    for r in rows:
        base = {f.name: None for f in ORDER_LINE_SCHEMA.fields}
        base.update({"organization_id": ORG, "data_source_id": "ds", "ingested_at": dt.datetime(2025, 1, 1)})
        base.update(r)
        full.append(tuple(base[f.name] for f in ORDER_LINE_SCHEMA.fields))
    return spark.createDataFrame(full, ORDER_LINE_SCHEMA)


def random_orders(seed=7, n=300):
    rnd = random.Random(seed)
    start = dt.datetime(2025, 1, 1)
    rows = []
    for i in range(n):
        od = start + dt.timedelta(hours=rnd.randint(0, 24 * 120), minutes=rnd.choice([0, 0, 17]))
        ret = rnd.choice([True, False, False, None])
        rd = od + dt.timedelta(days=rnd.randint(-3, 20)) if ret else None
        rows.append({
            "order_id": f"O{i:04d}", "order_date": od, "amount": rnd.choice([None, 10.0, 25.5, -3.0, 99.99]),
            "customer_id": rnd.choice(["c1", "c2", "c3", None]), "product_id": rnd.choice(["p1", "p2"]),
            "category": rnd.choice(["A", "B", None]), "fulfilment_method": "platform_fulfilled",
            "region": rnd.choice(["N", "S"]), "shipping_service": rnd.choice(["Economy", "Express"]),
            "return_event": ret, "return_date": rd,
        })
    return rows


def brute_force_rates(rows, dims):
    known = []
    for r in rows:
        if r["order_date"] is None:
            continue
        ret, rd, od = r["return_event"], r["return_date"], r["order_date"]
        label = None if ret is None else int(ret)
        k = rd if (ret is True and rd is not None and rd >= od) else (od + dt.timedelta(days=30) if ret is False else None)
        known.append((r, label, k))
    out = {}
    for r, _, _ in known:
        t = r["order_date"]
        prior = [(q, lab) for q, lab, k in known if k is not None and k < t]
        c_all, s_all = len(prior), sum(lab for _, lab in prior)
        m = s_all / c_all if c_all else 0.0
        for d in dims:
            grp = [lab for q, lab in prior if q[d] == r[d]]
            out[(r["order_id"], d)] = ((sum(grp) + 3 * m) / (len(grp) + 3), len(grp))
    return out


def test_historical_rates_equal_brute_force(spark):
    rows = random_orders()
    df = orders_frame(spark, rows)
    got = {(r.order_id, r.dimension): (r.hist_return_rate, r.hist_count)
           for r in features.historical_return_rates(features.label_known_time(df), bucket_unit="day").collect()}
    expected = brute_force_rates(rows, features.HISTORY_DIMENSIONS)
    assert got.keys() == expected.keys()
    for k, (rate, count) in expected.items():
        assert got[k][1] == count and abs(got[k][0] - rate) < 1e-12, k


def test_changing_a_future_label_changes_no_earlier_row(spark):
    rows = random_orders(seed=11, n=120)
    base = {(r.order_id, r.dimension): r.hist_return_rate
            for r in features.historical_return_rates(features.label_known_time(orders_frame(spark, rows))).collect()}
    latest = max(rows, key=lambda r: r["order_date"])
    flipped = [dict(r) for r in rows]
    for r in flipped:
        if r["order_id"] == latest["order_id"]:
            r["return_event"], r["return_date"] = (not r["return_event"]) if r["return_event"] is not None else True, r["order_date"]
    after = {(r.order_id, r.dimension): r.hist_return_rate
             for r in features.historical_return_rates(features.label_known_time(orders_frame(spark, flipped))).collect()}
    assert base == after


def test_single_late_return_does_not_leak(spark):
    start = dt.datetime(2025, 1, 1)
    rows = [{"order_id": f"O{i}", "order_date": start + dt.timedelta(days=i), "category": "A",
             "return_event": i == 19, "return_date": start + dt.timedelta(days=40) if i == 19 else None} for i in range(20)]
    rates = {r.order_id: r.hist_return_rate for r in features.historical_return_rates(
        features.label_known_time(orders_frame(spark, rows))).filter(F.col("dimension") == "category").collect()}
    assert rates["O0"] <= 0.05


def test_prior_order_history_equals_brute_force(spark):
    rows = random_orders(seed=3, n=200)
    got = {(r.order_id, r.dimension): (r.prior_order_count, r.prior_avg_amount)
           for r in features.prior_order_history(orders_frame(spark, rows)).collect()}
    usable = [r for r in rows if r["order_date"] is not None]
    mean = sum((r["amount"] or 0.0) for r in usable) / len(usable)
    for r in usable:
        for d in ("customer_id", "product_id"):
            if r[d] is None:
                assert got[(r["order_id"], d)] == (0, mean) or abs(got[(r["order_id"], d)][1] - mean) < 1e-9
                continue
            earlier = [q for q in usable if q[d] == r[d] and (q["order_date"], q["order_id"]) < (r["order_date"], r["order_id"])]
            count, avg = got[(r["order_id"], d)]
            assert count == len(earlier)
            exp = sum((q["amount"] or 0.0) for q in earlier) / len(earlier) if earlier else mean
            assert abs(avg - exp) < 1e-9


def test_running_totals_match_plain_window(spark):
    rnd = random.Random(5)
    data = [(rnd.choice(["hot", "hot", "hot", "cold", None]), rnd.randint(0, 500), i, rnd.randint(0, 9)) for i in range(2000)]
    df = spark.createDataFrame(data, "k string, t int, id int, v int").withColumn("b", (F.col("t") / 50).cast("int"))
    got = {r.id: r.cum_v for r in windows.running_totals(df, ["k"], "b", [F.col("t"), F.col("id")], ["v"]).collect()}
    for k in {d[0] for d in data}:
        rows = sorted((d for d in data if d[0] == k), key=lambda d: (d[1], d[2]))
        acc = 0
        for d in rows:
            assert got[d[2]] == acc
            acc += d[3]


def test_temporal_split_sizes_and_order(spark):
    start = dt.datetime(2025, 1, 1)
    rows = [{"order_id": f"O{i:03d}", "order_date": start + dt.timedelta(days=i // 3), "return_event": i % 4 == 0,
             "label_state": "NO_RETURN", "amount": 1.0} for i in range(101)]
    df = orders_frame(spark, [{k: v for k, v in r.items() if k != "label_state"} for r in rows]).withColumn("label_state", F.lit("NO_RETURN"))
    out = split.temporal_split(df).collect()
    counts = {s: sum(1 for r in out if r.split == s) for s in ("train", "validation", "test")}
    assert counts == {"train": 60, "validation": 20, "test": 21}
    by_split = {s: [r.order_date for r in out if r.split == s] for s in counts}
    assert max(by_split["train"]) <= min(by_split["validation"]) and max(by_split["validation"]) <= min(by_split["test"])
    assert sorted(r.position for r in out) == list(range(1, 102))


def test_one_hot_vectors_name_exactly_one_place(spark, sf0001):
    rows = modeling.leakage_safe_features(spark, sf0001).select("category", "one_hot_category").collect()
    names = sorted({r.category for r in rows if r.category is not None})
    assert rows and all(r.one_hot_category.toArray().sum() == 1 for r in rows)
    places = {r.category: int(r.one_hot_category.indices[0]) for r in rows}
    known = [places[n] for n in names]
    assert known == sorted(set(known)) and places.get(None, max(known) + 1) > max(known)


def test_order_jobs_read_the_raw_lines_once(spark, sf0001):
    for job in (orders.order_level_rollup, insights.segment_diagnosis):
        files = job(spark, sf0001).inputFiles()
        assert files and not any("order_lines" in f for f in files)


def test_totals_of_organizations_are_broadcast_whatever_their_estimated_size(spark):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        frame = orders_frame(spark, random_orders())
        scored = frame.select("organization_id", "order_id", F.lit(0.5).alias("score"))
        steps = scored.select("organization_id", "score", F.lit(0.1).alias("probability")).distinct()
        for found in (features.prior_order_history(frame), split.temporal_split(frame), patterns.calibrated(scored, steps)):
            assert "BroadcastHashJoin" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_history_is_found_without_joining_orders_to_themselves(spark):
    known = features.label_known_time(orders_frame(spark, random_orders(n=20)))
    assert "Join" not in features.historical_return_rates(known)._jdf.queryExecution().optimizedPlan().toString()
