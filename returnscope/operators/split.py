"""Temporal train / validation / test split per organization.

The position of an order is its rank by (order_date, order_id) within its
organization. It is computed with hour-bucketed running counts, so the
largest tenant is never sorted in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnscope.functions.columns import floor_div
from returnscope.operators.windows import dense_position
from returnscope.schema import ORG

TRAIN_FRACTION_TENTHS = 6
VALIDATION_END_TENTHS = 8


def temporal_split(supervised: DataFrame, train_tenths: int = TRAIN_FRACTION_TENTHS, validation_end_tenths: int = VALIDATION_END_TENTHS) -> DataFrame:
    """Add ``position`` (1-based) and ``split``: the first floor(0.6 n) orders
    are train, up to floor(0.8 n) validation, the rest test."""
    rows = supervised.filter(F.col("return_event").isNotNull() & F.col("order_date").isNotNull()).withColumn(
        "__hour", F.date_trunc("hour", F.col("order_date").cast("timestamp"))
    )
    ranked = dense_position(rows, [ORG], "__hour", [F.col("order_date"), F.col("order_id").asc_nulls_first()])
    sizes = rows.groupBy(ORG).agg(F.count(F.lit(1)).cast("bigint").alias("__n"))
    n = F.col("__n")
    split = (
        F.when(F.col("position") <= floor_div(n * train_tenths, 10), F.lit("train"))
        .when(F.col("position") <= floor_div(n * validation_end_tenths, 10), F.lit("validation"))
        .otherwise(F.lit("test"))
    )
    return ranked.join(F.broadcast(sizes), ORG, "left").withColumn("split", split).drop("__hour", "__n")
