"""Claim evidence rules, per-tenant models and the end-to-end run on a
small ready data set (all rows are made up for the tests)."""

import datetime as dt
import json
import random
import tempfile

from pyspark.sql import functions as F

from returnscope.operators import claims
from returnscope.plans import modeling, pipeline, training
from returnscope.schema import ORDER_LINE_SCHEMA

CLAIM_SCHEMA = (
    "claim_id string, organization_id string, order_id string, claimed_reason string, claim_timestamp timestamp_ntz, "
    "order_date timestamp_ntz, delivery_status string, customer_prior_return_count int, image_references array<string>"
)
SCORES_SCHEMA = "image_ref string, authenticity_score double, manipulation_score double, duplicate_score double, confidence double"


def test_reason_normalization_rules(spark):
    texts = ["  Box was BROKEN  ", "wrong item sent", "TOO LARGE", "ＤＡＭＡＧＥＤ", "", None, "changed my mind", "meh",
             "damaged and wrong size", "delayed by courier"]
    df = spark.createDataFrame([(t,) for t in texts], "claimed_reason string")
    got = [r[0] for r in df.select(claims.normalize_reason(F.col("claimed_reason"))).collect()]
    assert got == ["DAMAGED", "WRONG_ITEM", "SIZE_FIT", None, None, None, "CHANGED_MIND", None, "DAMAGED", "LATE_DELIVERY"]


def test_claim_status_and_signals(spark):
    t = dt.datetime(2025, 3, 1)
    rows = [
        ("c1", "o", "1", "arrived damaged", t, t, " Lost", 5, ["img1"]),
        ("c2", "o", "2", "too small", t, t, "delivered", 0, ["img2"]),
        ("c3", "o", "3", None, None, t, None, None, []),
        ("c4", "o", "4", "changed my mind", t, t, "delivered", 1, None),
    ]
    scores = [("img1", 0.9, 0.1, 0.1, 0.9), ("img2", 0.9, 0.1, 0.1, 0.9)]
    out = {r.claim_id: r for r in claims.review_claims(spark.createDataFrame(rows, CLAIM_SCHEMA), spark.createDataFrame(scores, SCORES_SCHEMA)).collect()}
    assert out["c1"].contradictory == ["DELIVERY_CONFLICT", "HISTORY_ELEVATED"] and out["c1"].status == "SUSPICIOUS"
    assert out["c2"].status == "SUPPORTED" and out["c2"].supporting == ["TIMELINE_OK", "DELIVERY_OK", "HISTORY_OK", "IMAGE_NORMAL"]
    assert out["c3"].missing == ["REASON_UNNORMALIZED", "TIMELINE_UNVERIFIED", "DELIVERY_UNKNOWN", "HISTORY_UNKNOWN", "NO_IMAGES"]
    assert out["c3"].status == "INDETERMINATE" and out["c3"].confidence == "low"
    assert out["c4"].missing == ["NO_IMAGES"] and out["c4"].status == "SUPPORTED"
    for r in out.values():
        assert "FRAUD" not in r.status and r.human_review_recommended == (r.status != "SUPPORTED")


def synthetic_orders(spark, org="org_ready", n=900, seed=3):
    """Made-up order-level history where Apparel returns far more often."""
    rnd = random.Random(seed)
    start = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(n):
        cat = rnd.choice(["Apparel", "Home", "Toys"])
        ret = rnd.random() < (0.6 if cat == "Apparel" else 0.12)
        od = start + dt.timedelta(hours=12 * i)
        base = {f.name: None for f in ORDER_LINE_SCHEMA.fields}
        base.update({
            "organization_id": org, "data_source_id": "ds", "ingested_at": od, "order_id": f"{org}-{i:05d}",
            "order_date": od, "amount": round(20 + rnd.random() * 80, 2), "category": cat, "region": rnd.choice(["N", "S"]),
            "customer_id": f"c{rnd.randint(0, 80)}", "product_id": f"p{rnd.randint(0, 30)}",
            "fulfilment_method": rnd.choice(["platform_fulfilled", "merchant_fulfilled"]), "shipping_service": "Standard",
            "payment_status": "paid", "return_event": ret, "return_date": od + dt.timedelta(days=5) if ret else None,
            "refund_event": False, "chargeback_event": False,
        })
        rows.append(tuple(base[f.name] for f in ORDER_LINE_SCHEMA.fields))
    return spark.createDataFrame(rows, ORDER_LINE_SCHEMA)


def test_every_dated_order_keeps_its_split(spark):
    undated, late = (F.col("order_id").endswith(end) for end in ("-00003", "-00004"))
    date = F.when(late, F.lit("2099-01-01").cast("timestamp_ntz")).when(~undated, F.col("order_date"))
    orders = synthetic_orders(spark).withColumn("order_date", date)
    orders = orders.withColumn("return_event", F.col("return_event") & ~late)
    found = {r.order_id: r.split for r in training.orders_with_split(orders).collect()}
    expected = {r.order_id: r.split for r in modeling.split_orders(orders).collect()}
    open_orders = {o for o, side in found.items() if side is None}
    assert len(found) == orders.where("order_date is not null").count() and len(open_orders) == 1
    assert {o: side for o, side in found.items() if side} == expected and set(expected.values()) == {"train", "validation", "test"}


def test_organization_run_completes_for_ready_tenant(spark, tmp_path):
    orders = synthetic_orders(spark).unionByName(synthetic_orders(spark, org="org_small", n=40, seed=5))
    root = tmp_path / "tables"
    orders.write.parquet(str(root / "order_lines.parquet"))
    spark.createDataFrame([(1, "org_ready", "category", "Apparel", dt.datetime(2024, 8, 1), "made-up change")],
                          "intervention_id bigint, organization_id string, dimension string, segment_value string, started_at timestamp_ntz, description string"
                          ).write.parquet(str(root / "interventions.parquet"))
    docs = {r.organization_id: r for r in pipeline.organization_risk_run(spark, str(root), out=str(tmp_path / "run")).collect()}
    assert docs["org_small"].run_status == "abstained" and docs["org_small"].scope == "INSUFFICIENT_DATA"
    ready = json.loads(docs["org_ready"].document)
    assert docs["org_ready"].run_status == "completed"
    assert ready["model"]["model_name"] == "logistic_regression" and ready["confusion"]["n"] > 0
    assert ready["top_finding"]["segment"] == "Apparel"
    assert len(ready["drift"]["signals"]) == 11 and ready["verifications"][0]["intervention_id"] == 1
    store = spark.read.parquet(str(tmp_path / "run" / "result_store"))
    assert store.filter((F.col("kind") == "order_risk_result") & (F.col("organization_id") != "org_ready")).count() == 0
