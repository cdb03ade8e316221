"""Ingest jobs: generic CSV exports, marketplace reports, payment pages,
refund flags, the multi-source canonical table and incremental loading."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnscope.schema import CANONICAL_FIELDS, ORG
from returnscope.session import new_run_folder, read_stored
from returnscope.sources import exports, incremental, marketplace, payments
from returnscope.sources.tables import order_lines, read_table
from returnscope.streaming import webhooks

CANONICAL_UNION_COLUMNS = (ORG, "source_kind", *CANONICAL_FIELDS, "available_fields")


def _export_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, int]:
    lines = read_table(spark, root, "export_lines")
    return lines, read_table(spark, root, "data_sources"), exports.header_width(lines)


def canonical_column_mapping(spark: SparkSession, root: str) -> DataFrame:
    lines, _, width = _export_inputs(spark, root)
    return exports.column_mapping(lines, width).select("file_id", "canonical_field", "source_header")


def generic_export_rows(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    lines, sources, width = _export_inputs(spark, root)
    mapping = exports.column_mapping(lines, width)
    return exports.ingest_exports(lines, sources, mapping, width), mapping


def ingest_generic_exports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the canonical rows of every export (partitioned by organization
    and file, so re-ingesting a file replaces its rows) and the per-file
    capabilities; return the canonical rows."""
    out = out or new_run_folder(spark, "generic_exports")
    lines, sources, width = _export_inputs(spark, root)
    mapping = exports.column_mapping(lines, width)
    rows = exports.ingest_exports(lines, sources, mapping, width)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(ORG, "file_id").parquet(f"{out}/canonical")
    stored = read_stored(spark, f"{out}/canonical")
    exports.export_capabilities(lines, sources, mapping, stored).write.mode("overwrite").parquet(f"{out}/capabilities")
    return stored.select(ORG, F.col("file_id").cast("bigint").alias("file_id"), "line_no", *CANONICAL_FIELDS)


def export_capabilities(spark: SparkSession, root: str) -> DataFrame:
    lines, sources, width = _export_inputs(spark, root)
    mapping = exports.column_mapping(lines, width)
    rows = exports.ingest_exports(lines, sources, mapping, width)
    return exports.export_capabilities(lines, sources, mapping, rows)


def marketplace_rows(spark: SparkSession, root: str) -> DataFrame:
    return marketplace.ingest_marketplace(read_table(spark, root, "marketplace_orders"), read_table(spark, root, "data_sources"))


def ingest_marketplace_exports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Append the canonical marketplace rows to each organization's table."""
    out = out or new_run_folder(spark, "marketplace_orders")
    rows = marketplace_rows(spark, root)
    rows.write.mode("append").partitionBy(ORG).parquet(f"{out}/canonical")
    return rows


def refunded_payment_ids(spark: SparkSession, root: str) -> DataFrame:
    return payments.refunded_payment_ids(read_table(spark, root, "gateway_pages"), read_table(spark, root, "data_sources"))


def payment_rows(spark: SparkSession, root: str) -> DataFrame:
    return payments.ingest_payment_pages(read_table(spark, root, "gateway_pages"), read_table(spark, root, "data_sources"))


def ingest_payment_pages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write canonical payment rows partitioned by organization."""
    out = out or new_run_folder(spark, "payment_orders")
    payment_rows(spark, root).write.mode("overwrite").partitionBy(ORG).parquet(f"{out}/canonical")
    return read_stored(spark, f"{out}/canonical").select(ORG, *payments.PAYMENT_FIELDS)


def webhook_log(spark: SparkSession, root: str) -> DataFrame:
    return webhooks.event_log(read_table(spark, root, "webhook_deliveries"), read_table(spark, root, "data_sources"))


def refund_events_to_flags(spark: SparkSession, root: str) -> DataFrame:
    return webhooks.refund_events_to_flags(webhook_log(spark, root))


def refreshed_payment_rows(spark: SparkSession, root: str) -> DataFrame:
    pages, sources = read_table(spark, root, "gateway_pages"), read_table(spark, root, "data_sources")
    refunded = payments.refunded_payment_ids(pages, sources).unionByName(refund_events_to_flags(spark, root))
    return payments.flag_refunds(payments.payment_orders(pages, sources), refunded).select(ORG, *payments.PAYMENT_FIELDS)


def refund_flag_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge refund flags from refund pages and processed refund events into
    the canonical payment orders (organization partitions are replaced, so a
    repeated refresh changes nothing)."""
    out = out or new_run_folder(spark, "payment_orders")
    refreshed_payment_rows(spark, root).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(ORG).parquet(
        f"{out}/canonical"
    )
    return read_stored(spark, f"{out}/canonical").select(ORG, *payments.PAYMENT_FIELDS)


def _ordered_fields(fields) -> F.Column:
    """Array of the given canonical fields in canonical order."""
    present = set(fields)
    return F.array(*[F.lit(f) for f in CANONICAL_FIELDS if f in present])


def canonical_orders_all_sources(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One multi-tenant canonical table from all three sources, with lineage
    and the fields each row's source provides; written by organization."""
    out = out or new_run_folder(spark, "canonical_orders")
    generic, mapping = generic_export_rows(spark, root)
    mapped = mapping.filter(F.col("source_header").isNotNull()).groupBy("file_id").agg(
        F.array_sort(F.collect_list(F.struct("field_order", "canonical_field"))).alias("__m")
    ).select("file_id", F.transform("__m", lambda x: x["canonical_field"]).alias("available_fields"))
    g = generic.join(mapped, "file_id", "left").withColumn("source_kind", F.lit("generic_csv"))
    m = marketplace_rows(spark, root).withColumn("source_kind", F.lit("marketplace_export")).withColumn(
        "available_fields", _ordered_fields(marketplace.MARKETPLACE_FIELDS)
    )
    p = refreshed_payment_rows(spark, root).withColumn("source_kind", F.lit("payment_gateway")).withColumn(
        "available_fields", _ordered_fields(payments.PAYMENT_FIELDS)
    )
    union = g.unionByName(m, allowMissingColumns=True).unionByName(p, allowMissingColumns=True)
    union = union.withColumn("available_fields", F.coalesce("available_fields", F.array().cast("array<string>")))
    table = union.select(*CANONICAL_UNION_COLUMNS)
    table.write.mode("overwrite").partitionBy(ORG).parquet(f"{out}/canonical")
    return read_stored(spark, f"{out}/canonical").select(*CANONICAL_UNION_COLUMNS)


def incremental_order_sync(spark: SparkSession, root: str, state: str | None = None, since: dt.datetime = incremental.DEFAULT_SINCE) -> DataFrame:
    """Load order lines newer than each organization's high-water mark."""
    state = state or new_run_folder(spark, "incremental_orders")
    loaded = incremental.sync_batch(spark, order_lines(spark, root), state, since)
    return loaded.select(*order_lines(spark, root).columns)
