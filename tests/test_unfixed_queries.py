"""Queries without a SQL statement, checked against brute force in Python,
a tolerance to the exact version, or a round trip."""

import csv
import datetime as dt
import hashlib
import hmac
import io
import json

import duckdb
from pyspark.sql import functions as F

from conftest import data_dir
from returnscope.plans import benchmark, events, ingest, insights, pipeline
from returnscope.sources.tables import read_table


def test_benchmark_split_counts_and_reproducible(spark):
    # Made-up scenarios: two families of 100 and 7 scenarios.
    rows = [(i, "big" if i < 100 else "small", False, "other", True) for i in range(107)]
    df = spark.createDataFrame(rows, "scenario_id bigint, family string, planted_effect boolean, segment string, return_event boolean")
    first = {r.scenario_id: r.split for r in benchmark.benchmark_split_of(df).collect()}
    again = {r.scenario_id: r.split for r in benchmark.benchmark_split_of(df).collect()}
    assert first == again
    big = [first[i] for i in range(100)]
    assert (big.count("dev"), big.count("validation"), big.count("test")) == (33, 33, 34)
    small = [first[i] for i in range(100, 107)]
    assert (small.count("dev"), small.count("validation"), small.count("test")) == (2, 2, 3)


def test_diagnosis_benchmark_counts_match_detail(spark):
    root = data_dir("sf0.1")
    rows = read_table(spark, root, "scenario_rows")
    result, detail = benchmark.diagnosis_benchmark_of(benchmark.benchmark_split_of(rows), benchmark.diagnosis.scenario_detection(rows))
    got = {r.split: r for r in result.collect()}
    for split in {r.split for r in detail.select("split").distinct().collect()}:
        d = [r for r in detail.collect() if r.split == split]
        tp = sum(r.detected and r.planted_effect for r in d)
        fp = sum(r.detected and not r.planted_effect for r in d)
        fn = sum(not r.detected and r.planted_effect for r in d)
        assert (got[split].tp, got[split].fp, got[split].fn, got[split].n_scenarios) == (tp, fp, fn, len(d))
        if got[split].precision_low is not None:
            assert got[split].precision_low <= got[split].precision_high


def test_splits_without_scenarios_are_listed(spark):
    rows = spark.createDataFrame([(1, "f", True, "target_segment", True)] * 3, "scenario_id bigint, family string, planted_effect boolean, segment string, return_event boolean")
    result, _ = benchmark.diagnosis_benchmark_of(benchmark.benchmark_split_of(rows), benchmark.diagnosis.scenario_detection(rows))
    found = {r.split: (r.n_scenarios, r.tp + r.fp + r.tn + r.fn, r.precision) for r in result.collect()}
    assert found["dev"] == found["validation"] == (0, 0, None) and found["test"][:2] == (1, 1)


def test_approximate_amount_drift_close_to_exact(spark):
    root = data_dir("sf0.01")
    exact = {r.organization_id: r for r in insights.amount_distribution_drift(spark, root).collect()}
    approx = {r.organization_id: r for r in insights.amount_drift_approximate(spark, root).collect()}
    assert exact.keys() == approx.keys()
    for org, e in exact.items():
        a = approx[org]
        if e.max_bin_deviation is not None and a.max_bin_deviation is not None:
            assert abs(e.max_bin_deviation - a.max_bin_deviation) <= 0.02
            if a.status != e.status:
                assert min(abs(e.max_bin_deviation - c) for c in (0.05, 0.15)) <= 0.02


NULLS = {"", "NA", "N/A", "n/a", "null", "NULL", "None", "NaN", "nan"}


def _parse_date(text):
    for fmt in ("%Y-%m-%d", "%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%SZ", "%m/%d/%Y %H:%M"):
        try:
            return dt.datetime.strptime(text, fmt)
        except (TypeError, ValueError):
            continue
    return None


def _python_processed_refunds(root):
    con = duckdb.connect()
    sources = {s: (o, sec) for s, o, sec in con.execute(
        f"select data_source_id, organization_id, webhook_secret from '{root}/data_sources.parquet' where kind = 'payment_webhook'").fetchall()}
    seen, out, log = set(), set(), {}
    for delivery_id, source, sig, body in con.execute(
            f"select delivery_id, data_source_id, signature, body from '{root}/webhook_deliveries.parquet' order by delivery_id").fetchall():
        if source not in sources or not sources[source][1]:
            continue
        org, secret = sources[source]
        valid = bool(sig) and hmac.compare_digest(sig, hmac.new(secret.encode(), body.encode(), hashlib.sha256).hexdigest())
        try:
            doc = json.loads(body)
        except ValueError:
            doc = None
        if not valid:
            log[delivery_id] = (org, "rejected")
            continue
        if not isinstance(doc, dict):
            continue
        eid = doc.get("id")
        status = "duplicate" if eid is not None and (org, eid) in seen else "processed"
        if eid is not None:
            seen.add((org, eid))
        log[delivery_id] = (org, status)
        if status == "processed" and doc.get("event") == "refund.processed":
            payload = doc.get("payload") or {}
            pid = ((payload.get("refund") or {}).get("entity") or {}).get("payment_id") or \
                ((payload.get("payment") or {}).get("entity") or {}).get("id")
            if pid:
                out.add((org, pid))
    return out, log


def test_refund_flags_and_org_log_equal_python(spark):
    root = data_dir("sf0.01")
    expected_flags, log = _python_processed_refunds(root)
    got = {(r.organization_id, r.payment_id) for r in ingest.refund_events_to_flags(spark, root).collect()}
    assert got == expected_flags
    org_log = {r.delivery_id: r.status for r in events.org_event_log(spark, root).collect()}
    assert org_log == {d: s for d, (o, s) in log.items() if o == events.DEFAULT_LOG_ORG}


def test_report_documents_round_trip(spark):
    root = data_dir("sf0.001")
    docs = pipeline.report_document_sink(spark, root).collect()
    orgs = {r.organization_id for r in read_table(spark, root, "order_lines").select("organization_id").distinct().collect()}
    assert {d.organization_id for d in docs} == orgs
    for d in docs:
        doc = json.loads(d.document)
        assert doc["organization_id"] == d.organization_id and doc["run_status"] == d.run_status
        if d.run_status == "abstained":
            assert doc["readiness"]["status"] == "NOT_READY" and doc["readiness"]["reasons"]
