"""Order risk table: displayed score, risk band and the segment signals of
each scored order, with a short key reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnscope.operators.diagnosis import segment_label
from returnscope.schema import ORG

# Dimensions shown as order signals, in display order.
SIGNAL_DIMENSIONS = ("fulfilment_method", "shipping_service", "category", "region")
MEDIUM_BAND_WIDTH = 0.20
DEFAULT_REASON = "Elevated model-predicted risk"
RISK_TABLE_COLUMNS = (
    "organization_id", "order_id", "order_date", "amount", "risk_score", "risk_level", "predicted_high_risk",
    "actual_return", "signals", "key_reason",
)


def display_score(score: F.Column) -> F.Column:
    """Clamp to [0, 1], map to .03 + .94 p and round to 2 decimals."""
    return F.round(F.lit(0.03) + F.lit(0.94) * F.least(F.lit(1.0), F.greatest(F.lit(0.0), score)), 2)


def risk_level(score: F.Column, threshold) -> F.Column:
    """high at or above the threshold, medium within 0.20 below it, else low."""
    if isinstance(threshold, F.Column):
        t, medium = threshold, F.greatest(F.lit(0.0), threshold - F.lit(MEDIUM_BAND_WIDTH))
    else:
        t, medium = F.lit(float(threshold)), F.lit(round(max(0.0, threshold - MEDIUM_BAND_WIDTH), 12))
    return F.when(score >= t, F.lit("high")).when(score >= medium, F.lit("medium")).otherwise(F.lit("low"))


def order_risk_table(scored: DataFrame, flagged: DataFrame, threshold) -> DataFrame:
    """``scored``: test orders with score, y and attributes; ``flagged``:
    (organization_id, dimension, segment) of practically significant segments.

    One small lookup per signal dimension (flagged segments are few) keeps
    the order rows in place: no regrouping of the orders.
    """
    out = scored
    for d in SIGNAL_DIMENSIONS:
        f = flagged.filter(F.col("dimension") == d).select(
            F.col(ORG).alias(f"__o_{d}"), F.col("segment").alias(f"__s_{d}"), F.lit(True).alias(f"__f_{d}")
        ).distinct()
        out = out.join(f, (F.col(ORG) == F.col(f"__o_{d}")) & (F.col(d).cast("string") == F.col(f"__s_{d}")), "left")
    items = [
        F.struct(
            F.lit(d).alias("dimension"),
            segment_label(F.col(d).cast("string")).alias("value"),
            F.coalesce(F.col(f"__f_{d}"), F.lit(False)).alias("flagged"),
        )
        for d in SIGNAL_DIMENSIONS
    ]
    signals = F.filter(F.array(*items), lambda s: s["value"].isNotNull())
    out = out.withColumn("signals", signals)
    flagged_values = F.transform(F.filter(F.col("signals"), lambda s: s["flagged"]), lambda s: s["value"])
    key_reason = F.when(F.size(flagged_values) == 0, F.lit(DEFAULT_REASON)).otherwise(
        F.array_join(F.slice(flagged_values, 1, 2), " + ")
    )
    s = F.col("score")
    return out.select(
        ORG,
        "order_id",
        "order_date",
        "amount",
        display_score(s).alias("risk_score"),
        risk_level(s, threshold).alias("risk_level"),
        (s >= (threshold if isinstance(threshold, F.Column) else F.lit(float(threshold)))).alias("predicted_high_risk"),
        F.col("y").alias("actual_return"),
        "signals",
        key_reason.alias("key_reason"),
    )


def risk_level_counts(table: DataFrame) -> DataFrame:
    return table.groupBy(ORG).agg(
        F.count_if(F.col("risk_level") == "high").cast("bigint").alias("n_high"),
        F.count_if(F.col("risk_level") == "medium").cast("bigint").alias("n_medium"),
        F.count_if(F.col("risk_level") == "low").cast("bigint").alias("n_low"),
    )
