"""Marketplace order reports to canonical order lines.

The return label is derived from the shipment status text; the raw status
is not kept. One output row per report row (repeats stay).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnscope.schema import ORG

# Shipment statuses (trimmed, lower-cased) that mean returned / not returned.
RETURN_STATUSES = (
    "returned to seller",
    "shipped - returned to seller",
    "shipped - rejected by buyer",
    "shipped - returning to seller",
)
NON_RETURN_STATUSES = ("shipped - delivered to buyer", "shipped", "delivered")

# Canonical fields a marketplace report provides, in canonical order.
MARKETPLACE_FIELDS = (
    "order_id", "order_date", "amount", "product_id", "category", "region", "fulfilment_method",
    "shipping_service", "return_event",
)
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def status_to_return(status: F.Column) -> F.Column:
    s = F.lower(F.regexp_replace(status, _EDGE_SPACE, ""))
    return F.when(s.isin(*RETURN_STATUSES), F.lit(True)).when(s.isin(*NON_RETURN_STATUSES), F.lit(False))


def ingest_marketplace(report: DataFrame, sources: DataFrame) -> DataFrame:
    org = sources.select("data_source_id", ORG)
    date = F.try_to_timestamp(F.col("date"), F.lit("MM-dd-yy"))
    return report.join(org, "data_source_id", "left").select(
        ORG,
        F.col("order_id"),
        date.alias("order_date"),
        F.col("amount").cast("double").alias("amount"),
        F.col("category"),
        F.col("fulfilment").alias("fulfilment_method"),
        F.col("ship_service_level").alias("shipping_service"),
        F.col("ship_state").alias("region"),
        F.col("sku").alias("product_id"),
        status_to_return(F.col("status")).alias("return_event"),
    )
