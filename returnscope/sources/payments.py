"""Payment-gateway pages and refund flags.

Landed collection pages are flattened with ``explode`` (the page union is
implicit: every page file is one row). Payments become canonical orders with
an unknown return label; refunds only flag their payment as refunded, never
as returned. The refund flag is an existence join on
(organization_id, payment id).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnscope.schema import ORG

PAYMENT_FIELDS = ("order_id", "order_date", "amount", "category", "region", "return_event", "refund_event")


def _page_items(pages: DataFrame, sources: DataFrame, entity: str) -> DataFrame:
    org = sources.select("data_source_id", ORG)
    return (
        pages.filter(F.col("entity") == entity)
        .join(org, "data_source_id", "left")
        .select(ORG, "page_id", "fetched_at", F.posexplode("items").alias("place", "item"))
    )


def refunded_payment_ids(pages: DataFrame, sources: DataFrame) -> DataFrame:
    """Distinct (organization, payment id) over refund items of any status."""
    items = _page_items(pages, sources, "refund")
    pid = F.col("item.payment_id")
    return items.filter(pid.isNotNull() & (pid != "")).select(ORG, pid.alias("payment_id")).distinct()


def payment_orders(pages: DataFrame, sources: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One canonical row per payment item occurrence (refund flag not set).

    ``keep`` may name where it was seen: ``fetched_at``, ``page_id`` and the ``place`` on the page.
    """
    items = _page_items(pages, sources, "payment")
    notes = F.col("item.notes")
    return items.select(
        ORG,
        F.col("item.id").alias("order_id"),
        F.timestamp_seconds(F.col("item.created_at")).alias("order_date"),
        (F.col("item.amount") / F.lit(100.0)).cast("double").alias("amount"),
        notes["category"].alias("category"),
        notes["region"].alias("region"),
        F.lit(None).cast("boolean").alias("return_event"),
        *keep,
    )


def flag_refunds(orders: DataFrame, refunded: DataFrame) -> DataFrame:
    """refund_event = (organization, order id) is a refunded payment; never NULL."""
    ids = refunded.select(F.col(ORG).alias("__org"), F.col("payment_id").alias("__pid")).distinct().withColumn("__hit", F.lit(True))
    joined = orders.drop("refund_event").join(
        ids, (F.col(ORG) == F.col("__org")) & (F.col("order_id") == F.col("__pid")), "left"
    )
    return joined.withColumn("refund_event", F.coalesce(F.col("__hit"), F.lit(False))).drop("__org", "__pid", "__hit")


def ingest_payment_pages(pages: DataFrame, sources: DataFrame) -> DataFrame:
    return flag_refunds(payment_orders(pages, sources), refunded_payment_ids(pages, sources))
