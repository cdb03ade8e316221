"""Incremental loading of order lines with a per-organization high-water mark.

Each run selects rows newer (strictly) than the organization's stored mark,
writes them as batch ``n`` of the canonical table, then commits the new
marks as batch ``n`` of the mark table. A batch's rows are written with
overwrite, so a run stopped before its marks were committed is simply
redone as the same batch on restart: no row is lost or loaded twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnscope.schema import ORG
from returnscope.session import path_exists

DEFAULT_SINCE = dt.datetime(2026, 1, 1)


def committed_marks(spark: SparkSession, state: str) -> tuple[DataFrame | None, int]:
    """Latest committed mark per organization and the last committed batch."""
    marks_path = f"{state}/marks"
    if not path_exists(spark, marks_path):
        return None, -1
    marks = spark.read.parquet(marks_path)
    last = marks.agg(F.max("batch")).first()[0]
    latest = marks.groupBy(ORG).agg(F.max("high_water_mark").alias("high_water_mark"))
    return latest, int(last if last is not None else -1)


def rows_after_marks(lines: DataFrame, marks: DataFrame | None, since=DEFAULT_SINCE) -> DataFrame:
    """Rows strictly newer than their organization's mark (``since`` when the
    organization has none); rows without an order date never qualify."""
    start = F.lit(since).cast("timestamp")
    if marks is None:
        return lines.filter(F.col("order_date") > start)
    m = marks.select(F.col(ORG).alias("__org"), F.col("high_water_mark").alias("__mark"))
    joined = lines.join(F.broadcast(m), F.col(ORG) == F.col("__org"), "left")
    return joined.filter(F.col("order_date") > F.coalesce(F.col("__mark"), start)).drop("__org", "__mark")


def sync_batch(spark: SparkSession, lines: DataFrame, state: str, since=DEFAULT_SINCE) -> DataFrame:
    """Run one incremental batch; returns the rows loaded by it."""
    marks, last = committed_marks(spark, state)
    batch = last + 1
    selected = rows_after_marks(lines, marks, since)
    batch_path = f"{state}/canonical/batch={batch}"
    selected.write.mode("overwrite").parquet(batch_path)
    loaded = spark.read.parquet(batch_path)
    new_marks = loaded.groupBy(ORG).agg(F.max("order_date").alias("high_water_mark")).withColumn("batch", F.lit(batch))
    new_marks.write.mode("append").parquet(f"{state}/marks")
    return loaded
