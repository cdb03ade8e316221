"""Imports of single exports and sources (rows made up for the tests), and models of
merchants with settled books."""

import datetime as dt

from returnscope.plans import imports, merchants
from returnscope.session import read_stored

LINES = "file_id bigint, file_name string, data_source_id string, line_no int, record string, received_at timestamp_ntz"
SOURCES = "data_source_id string, organization_id string, kind string, display_name string, created_at timestamp_ntz"
ITEM = "array<struct<id:string,amount:bigint,created_at:bigint,payment_id:string,notes:map<string,string>>>"


def landed(spark, folder, files):
    """Exports given as lists of lines, each from a source of its own, beside a report and two pages."""
    day = dt.datetime(2026, 1, 1)
    rows = [(f, f"{f}.csv", f"s{f}", n, line, day + dt.timedelta(hours=f)) for f, lines in enumerate(files) for n, line in enumerate(lines)]
    kinds = [(f"s{f}", "org_a", "generic_csv") for f in range(len(files) + 1)] + [("m", "org_b", "marketplace_export"), ("g", "org_b", "payment_gateway"), ("x", "org_b", "other")]
    tables = {
        "export_lines": (rows, LINES),
        "data_sources": ([(*k, "name", day) for k in kinds], SOURCES),
        "marketplace_orders": ([("m", "Shipped - Delivered to Buyer"), ("m", None), ("lost", None)], "data_source_id string, status string"),
        "gateway_pages": (
            [("g", "payment", day, [("p1", 5, 5, None, {}), ("p2", 5, 5, None, {})]), ("g", "refund", day + dt.timedelta(1), [])],
            f"data_source_id string, entity string, fetched_at timestamp_ntz, items {ITEM}",
        ),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_named_headers_replace_the_automatic_choice(spark, tmp_path):
    root = landed(spark, tmp_path, [["order_id,region,Ship To,Ship To,status", "1,N,first,second,lost"], ["order_id,region,ship to", "2,S,other"]])
    rows = {r.order_id: r for r in imports.override_export_mapping(spark, root, {"region": "Ship To", "delivery_status": None}).collect()}
    assert rows["1"].region == "first" and rows["1"].delivery_status is None
    assert rows["2"].region is None, "headers are compared exactly"
    plain = {r.order_id: r for r in imports.override_export_mapping(spark, root, {}).collect()}
    assert (plain["1"].region, plain["1"].delivery_status, plain["2"].region) == ("N", "lost", "S")


def test_each_export_is_judged_on_its_own(spark, tmp_path):
    start = dt.date(2025, 1, 1)
    good = [f"{i},{start + dt.timedelta(days=i)},10.5,{'yes' if i % 4 == 0 else 'no'}" for i in range(250)]
    undated = [f"{i},10.5,no" for i in range(250)]
    unnamed = ["2025-01-01,5,no", "2025-01-01,5,no", "2025-01-02,-5,yes"]
    head = "order_id,order_date,amount,returned"
    root = landed(spark, tmp_path, [[head, *good, good[0]], ["order_id,amount,returned", *undated], ["order_date,amount,returned", *unnamed], [head]])
    found = {r.file_id: r for r in imports.export_import_readiness(spark, root, str(tmp_path / "out")).collect()}
    assert set(found) == {0, 1, 2}, "a file without records has no row"
    assert (found[0].status, found[0].scope, found[0].n_raw_rows, found[0].n_orders, found[0].history_days) == ("READY", "GLOBAL_BASELINE", 251, 250, 249)
    assert found[1].fail_required and found[1].fail_labels and found[1].fail_history and not found[1].fail_dates
    assert found[1].n_labeled == 0 and found[1].history_days is None and found[1].scope == "INSUFFICIENT_DATA"
    assert found[2].n_orders == 2 and found[2].fail_required and found[2].fail_negative and not found[2].fail_null_id
    stored = read_stored(spark, str(tmp_path / "out" / "result_store"))
    assert stored.where("value like '%0.csv%'").count() == 1 and stored.count() == 3


def test_every_source_has_a_status(spark, tmp_path):
    root = landed(spark, tmp_path, [["order_id,returned,refunded", "1,yes,", "1,yes,"], ["order_id,refunded"]])
    found = {r.data_source_id: tuple(r)[3:] for r in imports.data_source_import_status(spark, root).collect()}
    assert found == {
        "s0": (2, True, True, dt.datetime(2026, 1, 1)),
        "s1": (0, False, False, dt.datetime(2026, 1, 1, 1)),
        "s2": (0, False, False, None),
        "m": (2, True, False, None),
        "g": (2, False, True, dt.datetime(2026, 1, 2)),
    }


def test_run_of_ready_merchants_adds_up(spark, sf0001):
    rows = merchants.organization_risk_run_completed(spark, sf0001).collect()
    assert rows
    for r in rows:
        assert r.tp + r.fp + r.tn + r.fn == r.test_n and r.train_n > r.validation_n > 0
        assert r.test_n < 200 or r.test_auc >= 0.6
        dimensions = [f.dimension for f in r.findings]
        assert all(dimensions.count(d) <= 5 for d in dimensions)


def test_one_candidate_is_selected(spark, sf0001):
    rows = merchants.candidate_model_comparison(spark, sf0001, tree_rounds=5, tree_step=0.3).collect()
    for organization in {r.organization_id for r in rows}:
        own = {r.model_name: r for r in rows if r.organization_id == organization}
        best = max(own, key=lambda k: (round(own[k].validation_auc, 4), k == "logistic_regression"))
        assert len(own) == 2 and [k for k in own if own[k].selected] == [best]
