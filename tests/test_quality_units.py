"""Duplicates, roll-up, contract, lifecycle and the readiness gate on small
literal frames (the inputs mirror the original project's unit tests)."""

import datetime as dt

from pyspark.sql import functions as F

from returnscope.operators import dedup, quality, rollup
from returnscope.schema import ORDER_LINE_SCHEMA

ORG = "org_test"


def lines(spark, rows):
    """Order lines from dicts; unspecified canonical fields are NULL."""
    full = []
    for r in rows:
        base = {f.name: None for f in ORDER_LINE_SCHEMA.fields}
        base.update({"organization_id": ORG, "data_source_id": "ds", "ingested_at": dt.datetime(2025, 1, 1)})
        base.update(r)
        full.append(tuple(base[f.name] for f in ORDER_LINE_SCHEMA.fields))
    return spark.createDataFrame(full, ORDER_LINE_SCHEMA)


def test_exact_duplicates_dropped_and_counted(spark):
    df = lines(spark, [{"order_id": "A", "amount": 10.0}, {"order_id": "A", "amount": 10.0}, {"order_id": "B", "amount": 20.0}])
    assert dedup.exact_duplicate_drop(df).count() == 2
    counts = dedup.dropped_duplicate_counts(dedup.count_copies(df)).first()
    assert counts["n_exact_duplicate_rows"] == 1


def test_line_items_conflict_and_repeat(spark):
    items = lines(spark, [{"order_id": "123", "product_id": p, "amount": 1.0} for p in "ABC"])
    assert [r.duplicate_class for r in dedup.duplicate_classification(items).collect()] == ["line_item"]
    conflict = lines(spark, [{"order_id": "123", "product_id": "A", "return_event": True},
                             {"order_id": "123", "product_id": "A", "return_event": False}])
    assert [r.duplicate_class for r in dedup.duplicate_classification(conflict).collect()] == ["conflict"]
    repeat = lines(spark, [{"order_id": "123", "return_event": True, "amount": 10.0, "product_id": "A"},
                           {"order_id": "123", "return_event": True, "amount": 10.0, "product_id": "A",
                            "ingested_at": dt.datetime(2025, 2, 1)}])
    assert [r.duplicate_class for r in dedup.duplicate_classification(repeat).collect()] == ["repeat"]


def test_null_product_counts_as_a_value(spark):
    df = lines(spark, [{"order_id": "9", "product_id": None}, {"order_id": "9", "product_id": "X"}])
    row = dedup.duplicate_classification(df).first()
    assert row.n_products == 2 and row.duplicate_class == "line_item"


def test_rollup_sums_amounts_and_any_true(spark):
    df = lines(spark, [
        {"order_id": "1", "product_id": "a", "amount": 10.0, "return_event": False},
        {"order_id": "1", "product_id": "b", "amount": 20.0, "return_event": True},
        {"order_id": "2", "product_id": "c", "amount": 30.0, "return_event": False},
    ])
    out = {r.order_id: r for r in rollup.order_level_rollup(df).collect()}
    assert out["1"].amount == 30.0 and out["1"].return_event is True
    assert out["2"].amount == 30.0 and out["2"].return_event is False


def test_rollup_disagreeing_attribute_and_all_null_label(spark):
    df = lines(spark, [
        {"order_id": "1", "product_id": "a", "category": "Books", "amount": None},
        {"order_id": "1", "product_id": "b", "category": "Electronics", "amount": None},
    ])
    row = rollup.order_level_rollup(df).first()
    assert row.category is None and row.return_event is None and row.amount == 0.0


def test_order_level_data_passes_unchanged(spark):
    df = lines(spark, [{"order_id": "1", "amount": None, "category": " Apparel "}, {"order_id": "2", "amount": 5.0}])
    out = {r.order_id: r for r in rollup.order_level_rollup(df).collect()}
    assert out["1"].amount is None and out["1"].category == " Apparel "


def test_contract_not_usable_and_absent(spark):
    df = lines(spark, [{"order_id": str(i), "order_date": dt.datetime(2025, 1, 1), "amount": 1.0,
                        "return_event": False, "region": "N" if i == 0 else None} for i in range(10)])
    contract = {r.field: r for r in quality.feature_contract_status(quality.organization_profile(df)).collect()}
    assert contract["region"].status == "NOT_USABLE" and abs(contract["region"].missing_fraction - 0.9) < 1e-12
    assert contract["order_id"].status == "REQUIRED"
    without = quality.organization_profile(df.drop("category"))
    absent = {r.field: r.status for r in quality.feature_contract_status(without).collect()}
    assert absent["category"] == "NOT_AVAILABLE"
    no_target = quality.organization_profile(df.drop("return_event"))
    assert {r.field: r.status for r in quality.feature_contract_status(no_target).collect()}["return_event"] == "REQUIRED_MISSING"
    assert {r.field: r.status for r in quality.feature_contract_status(no_target, require_target=False).collect()}["return_event"] == "NOT_AVAILABLE"


def test_label_states(spark):
    as_of = dt.datetime(2025, 6, 1)
    df = lines(spark, [
        {"order_id": "r", "order_date": as_of, "return_event": True},
        {"order_id": "p", "order_date": as_of - dt.timedelta(days=1), "return_event": False},
        {"order_id": "n", "order_date": as_of - dt.timedelta(days=60), "return_event": False},
        {"order_id": "u", "order_date": None, "return_event": False},
        {"order_id": "c", "order_date": as_of - dt.timedelta(days=60), "return_event": None},
        {"order_id": "edge", "order_date": as_of - dt.timedelta(days=30), "return_event": False},
        {"order_id": "almost", "order_date": as_of - dt.timedelta(days=30) + dt.timedelta(seconds=1), "return_event": False},
    ])
    states = {r.order_id: r.label_state for r in quality.label_lifecycle_state(df, as_of).collect()}
    assert states == {"r": "RETURNED", "p": "PENDING", "n": "NO_RETURN", "u": "PENDING", "c": "NO_RETURN",
                      "edge": "NO_RETURN", "almost": "PENDING"}


def test_elapsed_days_are_not_calendar_days(spark):
    df = lines(spark, [{"order_id": "a", "order_date": dt.datetime(2025, 1, 1, 23, 0)},
                       {"order_id": "b", "order_date": dt.datetime(2025, 1, 2, 1, 0)}])
    assert quality.history_span_days(quality.organization_profile(df)).first().history_days == 0


def ready_orders(spark, n=250):
    start = dt.datetime(2024, 1, 1)
    return lines(spark, [{"order_id": f"O{i}", "order_date": start + dt.timedelta(days=i), "amount": 100.0 + i,
                          "category": "A" if i % 2 else "B", "region": "R", "product_id": f"P{i % 7}",
                          "return_event": i % 5 == 0} for i in range(n)])


def test_readiness_gate_ready_and_reasons(spark):
    df = ready_orders(spark)
    raw = df.groupBy("organization_id").agg(F.count(F.lit(1)).alias("n_raw_rows"))
    gate = quality.readiness_gate(quality.organization_profile(df, dt.datetime(2025, 6, 1)), raw).first()
    assert gate.status == "READY" and gate.reasons == []
    small = ready_orders(spark, 50).union(lines(spark, [{"order_id": None, "order_date": None, "amount": -1.0}]))
    raw = small.groupBy("organization_id").agg(F.count(F.lit(1)).alias("n_raw_rows"))
    gate = quality.readiness_gate(quality.organization_profile(small, dt.datetime(2025, 6, 1)), raw).first()
    assert gate.status == "NOT_READY"
    assert gate.fail_dates and gate.fail_negative and gate.fail_null_id and gate.fail_orders and gate.fail_labels
    assert len(gate.reasons) == 5


def test_model_scope(spark):
    rows = [("a", "NOT_READY", 10, 1, 5, ["x"]), ("b", "READY", 300, 200, 60, []), ("c", "READY", 2000, 1600, 200, [])]
    gate = spark.createDataFrame(rows, "organization_id string, status string, n_orders bigint, n_labeled bigint, history_days bigint, reasons array<string>")
    scopes = {r.organization_id: r.scope for r in quality.model_scope_decision(gate).collect()}
    assert scopes == {"a": "INSUFFICIENT_DATA", "b": "GLOBAL_BASELINE", "c": "MERCHANT_SPECIFIC"}


def test_orders_of_a_large_table_are_not_dealt_by_organization(spark):
    # No table is small enough for Spark to broadcast it by itself, as with the totals of a large table.
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = [("a", f"o{i}", 1.0) for i in range(50)] + [("b", "o1", 2.0), ("b", "o1", 3.0)]
        lines = spark.createDataFrame(rows, "organization_id string, order_id string, amount double")
        orders = rollup.order_level_rollup(lines)
        assert {(r.organization_id, r.amount) for r in orders.collect()} == {("a", 1.0), ("b", 5.0)}
        plan = orders._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_copies_and_lines_of_an_order_meet_in_one_shuffle(spark):
    rows = [("a", "o1", "p", 1.0)] * 3 + [("a", "o1", "q", 2.0), ("b", "o1", None, 4.0), ("a", None, "p", 5.0), ("a", None, "p", 5.0), (None, None, "q", None)]
    lines = spark.createDataFrame(rows, "organization_id string, order_id string, product_id string, amount double")
    found = rollup.grouped_distinct_lines(lines)
    assert sorted(found.collect(), key=str) == sorted(rollup.grouped_lines(dedup.exact_duplicate_drop(lines)).collect(), key=str)
    # One for lines with an order id, two for those without.
    assert found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1].count("Exchange hashpartitioning") == 3
