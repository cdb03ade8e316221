"""Keyed tables under several writers, and payments from page files in any order."""

import datetime as dt
import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from returnscope.sources import change_log, payment_files


def test_writers_at_once_lose_nothing_and_merging_changes_nothing(spark, tmp_path):
    table = f"{tmp_path}/table"
    assert change_log.read_batches(spark, table) is None

    def write(k):
        rows = spark.createDataFrame([("007", f"own {k}", k), (None, "shared", k)], "org string, id string, version int")
        change_log.add_batch(rows, table, f"b{k}", ["org"])

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(write, range(4)))
    write(3)  # written again after a stop
    current = lambda: {(r.org, r.id): r.version for r in change_log.latest(change_log.read_batches(spark, table), ["org", "id"], F.col("version")).collect()}
    expected = {("007", f"own {k}"): k for k in range(4)} | {(None, "shared"): 3}
    assert change_log.read_batches(spark, table).count() == 8 and current() == expected
    change_log.merge_batches(spark, table, ["org", "id"], F.col("version"), ["org"])
    assert change_log.read_batches(spark, table).count() == 5 and current() == expected
    write(9)
    assert current() == expected | {("007", "own 9"): 9, (None, "shared"): 9}


def test_an_unfinished_write_is_not_seen(spark, tmp_path):
    table = f"{tmp_path}/table"
    rows = spark.createDataFrame([(1, "x")], "id int, value string")
    change_log.add_batch(rows, table)
    rows.write.parquet(f"{table}/rows/_begun")
    assert change_log.read_batches(spark, table).count() == 1


def page(number, entity, items, source="s", minute=0):
    fetched = dt.datetime(2025, 5, 1, 0, minute).isoformat() + "Z"
    return {"page_id": number, "data_source_id": source, "entity": entity, "fetched_at": fetched, "skip": 0, "count": len(items), "items": items}


def pay(name, amount, region=None):
    return {"id": name, "amount": amount, "created_at": 1_700_000_000, "notes": {"region": region} if region else None}


# Made-up pages: a refund before its payment, a payment fetched again, an unknown source, payments without an id.
PAGES = [
    page(1, "refund", [{"id": "r1", "payment_id": "p1"}, {"id": "r2", "payment_id": ""}, {"id": "r3", "payment_id": None}]),
    page(2, "payment", [pay("p1", 100), pay("p2", 250, "North"), pay("p2", 251, "South"), pay("", 1), pay(None, 1)], minute=5),
    page(3, "payment", [pay("p2", 999)], minute=1),
    page(4, "payment", [pay("p1", 7)], source="gone"),
    page(5, "payment", []),
]


def test_payments_do_not_depend_on_the_order_of_arrival(spark, tmp_path):
    sources = spark.createDataFrame([("s", "007")], "data_source_id string, organization_id string")
    expected = {("007", "p1", 1.0, None, True), ("007", "p2", 2.51, "South", False)}
    for name, pages in (("forth", PAGES), ("back", PAGES[::-1])):
        landing = tmp_path / name
        landing.mkdir()
        for k, content in enumerate(pages):
            (landing / f"{k}.json").write_text(json.dumps(content, indent=1))
            if k % 2:  # some files arrive alone, some together
                payment_files.sync_pages(spark, str(landing), sources, f"{tmp_path}/{name}-store")
        for _ in range(2):
            rows = payment_files.sync_pages(spark, str(landing), sources, f"{tmp_path}/{name}-store", max_files=1).collect()
            assert {(r.organization_id, r.order_id, r.amount, r.region, r.refund_event) for r in rows} == expected and len(rows) == 2


def test_no_pages_give_no_payments(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    sources = spark.createDataFrame([("s", "007")], "data_source_id string, organization_id string")
    assert payment_files.sync_pages(spark, str(tmp_path / "landing"), sources, f"{tmp_path}/store").count() == 0


def runs(spark, *rows):
    return spark.createDataFrame([(o, r, dt.datetime(2025, 1, day)) for o, r, day in rows], "organization_id string, run_id string, trained_at timestamp")


def test_a_batch_without_rows_keeps_the_columns(spark, tmp_path):
    nothing = runs(spark).withColumn("n", F.lit(1))
    assert change_log.add_batch(nothing, f"{tmp_path}/t", partition_by=["organization_id"])
    assert set(change_log.read_batches(spark, f"{tmp_path}/t").columns) == set(nothing.columns)
    change_log.add_batch(runs(spark, ("007", "a", 1)).withColumn("n", F.lit(1)), f"{tmp_path}/t", partition_by=["organization_id"])
    assert [r.organization_id for r in change_log.read_batches(spark, f"{tmp_path}/t").collect()] == ["007"]
