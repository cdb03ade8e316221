"""Stored results keep their ids and earlier records; choices follow their tie rules."""

import datetime as dt

from returnscope.operators import diagnosis, evaluate
from returnscope.plans import events
from returnscope.sources.tables import read_table


def test_equally_far_thresholds_give_the_smaller(spark):
    rows = [("o", 0.5, True), ("o", 0.5, False), ("o", 0.9, True), ("o", 0.1, False)]
    scored = spark.createDataFrame(rows[2:], "organization_id string, score double, y boolean")
    assert evaluate.decision_threshold_selection(scored, [0.3, 0.7]).first()["threshold"] == 0.3


def test_interventions_may_name_any_order_column(spark):
    start = dt.datetime(2025, 1, 1)
    orders = [("o", start + dt.timedelta(days=d), d < 0, "gift") for d in range(-50, 50)]
    rows = spark.createDataFrame(orders, "organization_id string, order_date timestamp, return_event boolean, note string")
    changes = [(1, "o", "note", "gift", start), (2, "o", "note", "none", start), (3, "o", "absent", "gift", start)]
    named = spark.createDataFrame(changes, "intervention_id int, organization_id string, dimension string, segment_value string, started_at timestamp")
    found = {r.intervention_id: r for r in diagnosis.before_after_verification(rows, named).collect()}
    assert (found[1].before_n, found[1].before_returns, found[1].after_n, found[1].after_returns, found[1].improved) == (50, 50, 50, 0, True)
    assert found[2].before_n == found[3].after_n == 0 and found[2].improved is None


def test_deliveries_in_many_files_give_the_same_log(spark, sf0001, tmp_path):
    for name in ("webhook_deliveries", "data_sources"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    one = sorted(map(tuple, events.idempotent_event_log(spark, sf0001).select("delivery_id", "organization_id").collect()))
    many = sorted(map(tuple, events.idempotent_event_log(spark, str(tmp_path)).select("delivery_id", "organization_id").collect()))
    assert one == many and len(one) <= read_table(spark, sf0001, "webhook_deliveries").count()
