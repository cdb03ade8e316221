"""One organization's results do not change when another organization's
rows change (every job keys its work by organization_id)."""

import os

from pyspark.sql import functions as F

from conftest import data_dir
from returnscope.plans import insights, modeling, orders

TENANT = "org_kestrel_kids"


def _rows(df):
    return sorted(tuple(r) for r in df.filter(F.col("organization_id") == TENANT).collect())


def test_other_tenants_do_not_leak(spark, tmp_path):
    root = data_dir("sf0.001")
    lines = spark.read.parquet(os.path.join(root, "order_lines.parquet"))
    changed = lines.withColumn(
        "return_event", F.when(F.col("organization_id") != TENANT, ~F.col("return_event")).otherwise(F.col("return_event"))
    ).withColumn("amount", F.when(F.col("organization_id") != TENANT, F.col("amount") * 3).otherwise(F.col("amount")))
    other = tmp_path / "changed"
    changed.write.parquet(str(other / "order_lines.parquet"))
    for job in (orders.readiness_gate, modeling.historical_return_rates, modeling.temporal_split,
                modeling.confusion_counts, insights.segment_diagnosis, insights.return_rate_drift):
        assert _rows(job(spark, root)) == _rows(job(spark, str(other))), job.__name__
