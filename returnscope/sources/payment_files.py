"""One current table of payments from JSON page files that keep arriving.

A stream reads each page file once. Its payments and the ids of refunded payments are added to two keyed tables;
reading them together gives every payment's latest state, whether its refund came before or after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnscope.schema import ORG
from returnscope.sources import change_log, payments

NOTES = "notes struct<category string, region string, comment string>"
ITEM = f"id string, entity string, amount bigint, currency string, status string, method string, created_at bigint, payment_id string, {NOTES}"
PAGE = f"page_id bigint, data_source_id string, entity string, fetched_at timestamp, skip int, count int, items array<struct<{ITEM}>>"
#: Batches after which they are merged into one.
MERGE_AFTER = 50

SEEN = ("fetched_at", "page_id", "place")
KEYS = (ORG, "order_id")


def current_payments(spark: SparkSession, store: str) -> DataFrame:
    """The latest occurrence of every payment in the store, with its refund flag."""
    rows = change_log.read_batches(spark, f"{store}/payments")
    refunded = change_log.read_batches(spark, f"{store}/refunds")
    if rows is None or refunded is None:
        columns = ", ".join(f"{c} {t}" for c, t in zip((ORG, *payments.PAYMENT_FIELDS), ("string", "string", "timestamp", "double", "string", "string", "boolean", "boolean"), strict=True))
        return spark.createDataFrame([], columns)
    last = change_log.latest(rows, KEYS, F.struct(*SEEN))
    return payments.flag_refunds(last, refunded).select(ORG, *payments.PAYMENT_FIELDS)


def sync_pages(spark: SparkSession, landing: str, sources: DataFrame, store: str, max_files: int = 1000) -> DataFrame:
    """Add all page files that arrived since the last call and return the current payments.

    Pages of unknown sources and payments without an id are left out. ``store`` keeps the tables and what was loaded.
    """
    pages = spark.readStream.schema(PAGE).options(multiLine=True, maxFilesPerTrigger=max_files, recursiveFileLookup=True).json(landing)
    known = sources.where(F.col(ORG).isNotNull())

    def add(batch: DataFrame, number: int) -> None:
        found = payments.payment_orders(batch, known, keep=SEEN).where(F.col(ORG).isNotNull() & (F.col("order_id") != ""))
        change_log.add_batch(change_log.latest(found, KEYS, F.struct(*SEEN)), f"{store}/payments", str(number))
        refunded = payments.refunded_payment_ids(batch, known).where(F.col(ORG).isNotNull())
        change_log.add_batch(refunded, f"{store}/refunds", str(number))
        if number % MERGE_AFTER == MERGE_AFTER - 1:
            change_log.merge_batches(spark, f"{store}/payments", KEYS, F.struct(*SEEN))
            change_log.merge_batches(spark, f"{store}/refunds", (ORG, "payment_id"), F.lit(1))

    writer = pages.writeStream.foreachBatch(add).option("checkpointLocation", f"{store}/loaded")
    writer.trigger(availableNow=True).start().awaitTermination()
    return current_payments(spark, store)
