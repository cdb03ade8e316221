"""Webhook signatures, the streaming event log (equal to the batch log, also
across a restart), CSV export mapping and ingest, and the result store."""

import csv
import hashlib
import hmac
import io
import json
import os
import tempfile

import duckdb
from pyspark.sql import functions as F

from conftest import data_dir
from returnscope.plans import events, ingest
from returnscope.sources import change_log
from returnscope.sources.tables import read_table
from returnscope.streaming import webhooks


def test_signature_equals_python_hmac(spark, sf001):
    got = {r.delivery_id: (r.has_secret, r.signature_valid) for r in events.event_signature_check(spark, sf001).collect()}
    con = duckdb.connect()
    secrets = dict(con.execute(f"select data_source_id, webhook_secret from '{sf001}/data_sources.parquet' where kind = 'payment_webhook'").fetchall())
    rows = con.execute(f"select delivery_id, data_source_id, signature, body from '{sf001}/webhook_deliveries.parquet'").fetchall()
    for delivery_id, source, signature, body in rows:
        secret = secrets.get(source)
        has_secret = bool(secret)
        valid = bool(has_secret and signature and hmac.compare_digest(
            signature, hmac.new(secret.encode(), body.encode(), hashlib.sha256).hexdigest()))
        assert got[delivery_id] == (has_secret if source in secrets else False, valid), delivery_id


def test_long_secret_is_hashed_first(spark):
    # Made-up secret and body for the test.
    secret, body = "k" * 100, '{"id":"evt_1","event":"payment.captured","created_at":1}'
    sig = hmac.new(secret.encode(), body.encode(), hashlib.sha256).hexdigest()
    sources = spark.createDataFrame([("ds", "org", "payment_webhook", secret)], "data_source_id string, organization_id string, kind string, webhook_secret string")
    deliveries = spark.createDataFrame([(1, "ds", sig, body)], "delivery_id bigint, data_source_id string, signature string, body string")
    assert webhooks.resolve_and_verify(deliveries, sources).first().signature_valid


def _python_log(root):
    con = duckdb.connect()
    sources = {s: (o, sec) for s, o, sec in con.execute(
        f"select data_source_id, organization_id, webhook_secret from '{root}/data_sources.parquet' where kind = 'payment_webhook'").fetchall()}
    rows = con.execute(f"select delivery_id, data_source_id, signature, body from '{root}/webhook_deliveries.parquet' order by delivery_id").fetchall()
    seen, log = set(), {}
    for delivery_id, source, sig, body in rows:
        if source not in sources or not sources[source][1]:
            continue
        org, secret = sources[source]
        try:
            doc = json.loads(body)
            doc = doc if isinstance(doc, dict) else None
        except ValueError:
            doc = None
        valid = bool(sig) and hmac.compare_digest(sig, hmac.new(secret.encode(), body.encode(), hashlib.sha256).hexdigest())
        if not valid:
            log[delivery_id] = "rejected"
            continue
        if doc is None:
            continue
        eid = doc.get("id")
        if eid is None:
            log[delivery_id] = "processed"
        elif (org, eid) in seen:
            log[delivery_id] = "duplicate"
        else:
            seen.add((org, eid))
            log[delivery_id] = "processed"
    return log


def test_batch_and_stream_logs_equal_python(spark, sf001):
    expected = _python_log(sf001)
    batch = {r.delivery_id: r.status for r in webhooks.event_log(
        read_table(spark, sf001, "webhook_deliveries"), read_table(spark, sf001, "data_sources")).collect()}
    assert batch == expected
    stream = {r.delivery_id: r.status for r in events.webhook_event_ingest(spark, sf001).collect()}
    assert stream == expected


def test_stream_restart_neither_loses_nor_repeats(spark, sf001):
    landing = os.path.join(tempfile.mkdtemp(prefix="landing-"), "deliveries")
    out = tempfile.mkdtemp(prefix="events-")
    deliveries = read_table(spark, sf001, "webhook_deliveries")
    sources = read_table(spark, sf001, "data_sources")
    n = deliveries.count()
    deliveries.filter(F.col("delivery_id") < n // 2).coalesce(1).write.mode("append").parquet(landing)
    webhooks.run_webhook_ingest(spark, landing, sources, out)
    deliveries.filter(F.col("delivery_id") >= n // 2).coalesce(1).write.mode("append").parquet(landing)
    webhooks.run_webhook_ingest(spark, landing, sources, out)
    webhooks.run_webhook_ingest(spark, landing, sources, out)
    log = webhooks.logged_events(spark, out)
    statuses = {r.delivery_id: r.status for r in log.collect()}
    assert log.count() == len(statuses)
    assert statuses == _python_log(sf001)
    quarantine = change_log.read_batches(spark, os.path.join(out, "quarantine"))
    assert quarantine.count() == quarantine.select("delivery_id").distinct().count()
    secrets = [r[0] for r in sources.filter(F.col("webhook_secret") != "").select("webhook_secret").collect()]
    for folder in ("event_log", "quarantine"):
        text = " ".join(str(r) for r in change_log.read_batches(spark, os.path.join(out, folder)).collect())
        assert not any(s in text for s in secrets)


def test_an_interrupted_batch_is_logged_once_and_old_ids_are_forgotten(spark, sf001, tmp_path):
    deliveries, sources = read_table(spark, sf001, "webhook_deliveries"), read_table(spark, sf001, "data_sources")
    expected = _python_log(sf001)
    for _ in range(2):
        webhooks.log_new_deliveries(deliveries, sources, f"{tmp_path}/a", "0")
    assert {r.delivery_id: r.status for r in webhooks.logged_events(spark, f"{tmp_path}/a").collect()} == expected
    later = deliveries.withColumns({"received_at": F.col("received_at") + F.expr("interval 2000 days"), "delivery_id": F.col("delivery_id") + 10**6})
    for remember, again in ((None, 0), ("1 day", sum(s == "processed" for s in expected.values()))):
        out = f"{tmp_path}/{again}"
        webhooks.log_new_deliveries(deliveries, sources, out, "0")
        webhooks.log_new_deliveries(later, sources, out, "1", remember)
        new = webhooks.logged_events(spark, out).where("delivery_id >= 1000000 and event_id is not null and status = 'processed'")
        unnamed = webhooks.logged_events(spark, out).where("delivery_id < 1000000 and event_id is null and status = 'processed'").count()
        assert new.count() == max(again - unnamed, 0)


def test_incremental_sync_resumes_after_mark(spark, sf001):
    state = tempfile.mkdtemp(prefix="sync-")
    from returnscope.sources import incremental
    lines = read_table(spark, sf001, "order_lines")
    first = incremental.sync_batch(spark, lines, state)
    assert first.count() == lines.filter(F.col("order_date") > F.lit("2026-01-01").cast("timestamp_ntz")).count()
    assert incremental.sync_batch(spark, lines, state).count() == 0


def test_refund_flags_never_null(spark, sf001):
    rows = ingest.refund_flag_refresh(spark, sf001)
    assert rows.filter(F.col("refund_event").isNull()).count() == 0
    assert rows.count() == ingest.ingest_payment_pages(spark, sf001).count()
    assert rows.filter("refund_event").count() >= ingest.ingest_payment_pages(spark, sf001).filter("refund_event").count()


def test_all_sources_carry_lineage(spark):
    root = data_dir("sf0.001")
    table = ingest.canonical_orders_all_sources(spark, root)
    kinds = {r.source_kind for r in table.select("source_kind").distinct().collect()}
    assert kinds == {"generic_csv", "marketplace_export", "payment_gateway"}
    assert table.filter(F.size("available_fields") == 0).count() == 0
