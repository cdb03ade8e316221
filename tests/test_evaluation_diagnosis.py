"""Metrics, threshold choice, bootstrap, exposure, diagnosis and the z-test
on literal inputs (mirroring the original project's unit tests)."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from returnscope.operators import diagnosis, evaluate

ORG = "org_test"


def scored(spark, ys, ps, amounts=None):
    amounts = amounts or [1.0] * len(ys)
    return spark.createDataFrame([(ORG, bool(y), float(p), float(a)) for y, p, a in zip(ys, ps, amounts)],
                                 "organization_id string, y boolean, score double, amount double")


def test_confusion_and_metrics(spark):
    df = scored(spark, [1, 1, 1, 0, 0, 0, 0, 0], [.9, .8, .3, .7, .2, .1, .05, .6])
    c = evaluate.confusion_counts(df, 0.5).first()
    assert (c.tp, c.fp, c.fn, c.tn, c.n) == (2, 2, 1, 3, 8)
    m = evaluate.classification_metrics(evaluate.confusion_counts(df, 0.5), 0.5).first()
    assert abs(m.precision - 0.5) < 1e-12 and abs(m.recall - 2 / 3) < 1e-12 and abs(m.fpr - 0.4) < 1e-12


def test_undefined_metrics_are_null_with_flags(spark):
    none_predicted = evaluate.classification_metrics(evaluate.confusion_counts(scored(spark, [1, 0], [.1, .2]), 0.5), 0.5).first()
    assert none_predicted.precision is None and not none_predicted.precision_defined and none_predicted.f1 is None
    no_positives = evaluate.classification_metrics(evaluate.confusion_counts(scored(spark, [0, 0], [.9, .2]), 0.5), 0.5).first()
    assert no_positives.recall is None and no_positives.fnr is None and not no_positives.recall_defined


def test_exposure(spark):
    df = scored(spark, [1, 0, 1, 0], [.9, .9, .1, .1], [100.0, 200.0, 300.0, 400.0])
    e = evaluate.financial_exposure(df, 0.5).first()
    assert (e.predicted_return_exposure, e.observed_return_value, e.false_positive_exposure, e.false_negative_exposure) == (300.0, 400.0, 200.0, 300.0)
    assert e.pct_orders_high_risk == 0.5


def test_sweep_is_monotone_and_matches_single_thresholds(spark):
    rnd = random.Random(1)
    df = scored(spark, [rnd.random() < .3 for _ in range(400)], [rnd.random() for _ in range(400)])
    sweep = {r.threshold: r for r in evaluate.threshold_sweep(df).collect()}
    for t in evaluate.SWEEP_THRESHOLDS:
        c = evaluate.confusion_counts(df, t).first()
        assert (sweep[t].tp, sweep[t].fp, sweep[t].tn, sweep[t].fn) == (c.tp, c.fp, c.tn, c.fn)
    tps = [sweep[t].tp for t in sorted(sweep)]
    assert tps == sorted(tps, reverse=True)


def test_ranking_metrics_exact_with_ties(spark):
    ys = [1, 0, 1, 0, 1, 0, 0]
    ps = [.8, .8, .5, .3, .3, .1, .9]
    r = evaluate.ranking_metrics(scored(spark, ys, ps)).first()
    pos = [p for y, p in zip(ys, ps) if y]
    neg = [p for y, p in zip(ys, ps) if not y]
    auc = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg) / (len(pos) * len(neg))
    assert abs(r.roc_auc - auc) < 1e-12
    ap, prev = 0.0, 0.0
    for v in sorted(set(ps), reverse=True):
        sel = [y for y, p in zip(ys, ps) if p >= v]
        rec = sum(sel) / sum(ys)
        ap += (rec - prev) * (sum(sel) / len(sel))
        prev = rec
    assert abs(r.average_precision - ap) < 1e-12


def test_threshold_selection_prefers_feasible(spark):
    ys = [1] * 50 + [0] * 50
    ps = [0.8] * 45 + [0.2] * 5 + [0.1] * 45 + [0.9] * 5
    t = evaluate.decision_threshold_selection(scored(spark, ys, ps)).first()
    assert t.feasible and t.precision >= .7 and t.recall >= .7 and abs(t.threshold - 0.5) < 0.31


def test_bootstrap_close_to_independent_resampling(spark):
    rnd = np.random.default_rng(0)
    ys = rnd.random(300) < .35
    ps = np.clip(ys * .3 + rnd.random(300) * .7, 0, 1)
    df = scored(spark, ys.tolist(), ps.tolist())
    got = evaluate.bootstrap_precision_recall(evaluate.confusion_counts(df, .5)).first()
    pred = ps >= .5
    prec, rec = [], []
    for _ in range(2000):
        idx = rnd.integers(0, 300, 300)
        tp = np.sum(pred[idx] & ys[idx]); fp = np.sum(pred[idx] & ~ys[idx]); fn = np.sum(~pred[idx] & ys[idx])
        if tp + fp: prec.append(tp / (tp + fp))
        if tp + fn: rec.append(tp / (tp + fn))
    lo, hi = np.percentile(prec, [2.5, 97.5])
    assert abs(got.precision_low - lo) < .03 and abs(got.precision_high - hi) < .03
    lo, hi = np.percentile(rec, [2.5, 97.5])
    assert abs(got.recall_low - lo) < .03 and abs(got.recall_high - hi) < .03


def test_biased_segment_is_found_and_tiny_segment_skipped(spark):
    rnd = random.Random(0)
    rows = []
    for i in range(2000):
        f = "platform_fulfilled" if rnd.random() < .7 else "third_party_fulfilled"
        rate = .10 if f == "platform_fulfilled" else .30
        rows.append((ORG, f, "c", "r", "s", rnd.random() < rate))
    rows += [(ORG, "rare", "c", "r", "s", True)] * 5
    df = spark.createDataFrame(rows, "organization_id string, fulfilment_method string, category string, region string, shipping_service string, return_event boolean")
    diag = diagnosis.segment_diagnosis(df)
    assert diag.filter(F.col("segment") == "rare").count() == 0
    top = diagnosis.top_finding(diag).first()
    assert top.segment == "third_party_fulfilled" and top.relative_risk > 2
    advice = diagnosis.finding_recommendations(diagnosis.top_finding(diag)).first()
    assert advice.segment_label == "Third-party fulfilment" and "Third-party fulfilment" in advice.recommendation
    for word in ("cause", "fraud", "will save"):
        assert word not in advice.summary.replace("not a proven cause", "")


def test_two_proportion_test(spark):
    rows = [(1, 300, 1000, 150, 1000), (2, 100, 1000, 300, 1000), (3, 2, 10, 1, 10), (4, 100, 1000, 98, 1000)]
    df = spark.createDataFrame(rows, "k int, x1 bigint, n1 bigint, x2 bigint, n2 bigint")
    z, p = diagnosis.two_proportion_z("x1", "n1", "x2", "n2")
    out = {r.k: r for r in df.select("k", z.alias("z"), p.alias("p")).collect()}
    pool = 450 / 2000
    z1 = (.3 - .15) / math.sqrt(pool * (1 - pool) * (2 / 1000))
    assert abs(out[1].z - z1) < 1e-9 and abs(out[1].p - math.erfc(abs(z1) / math.sqrt(2))) < 1e-12
    assert out[2].z < 0 and out[4].p > .05
