"""Jobs that judge what merchants import: readiness of each export, manual
header mappings and the state of every connected data source."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnscope.operators import dedup, quality, rollup
from returnscope.plans.orders import raw_row_counts
from returnscope.schema import CANONICAL_FIELDS, ORG, REQUIRED_FIELDS
from returnscope.session import new_run_folder, read_stored
from returnscope.sources import exports, marketplace, tenant_store
from returnscope.sources.tables import read_table

#: Headers of a merchant whose exports name these fields in their own way.
DEFAULT_OVERRIDES = {"fulfilment_method": "warehouse_code", "review_text": "Internal Note", "delivery_status": None}


def override_export_mapping(
    spark: SparkSession, root: str, overrides: Mapping[str, str | None] | None = None, out: str | None = None
) -> DataFrame:
    """Canonical rows of all exports with some fields read from headers that the
    merchant names. The mapping of every file is kept in ``<out>/mapping``."""
    out = out or new_run_folder(spark, "mapped_exports")
    lines, sources = read_table(spark, root, "export_lines"), read_table(spark, root, "data_sources")
    width = exports.header_width(lines)
    chosen = exports.override_mapping(
        exports.column_mapping(lines, width), lines, DEFAULT_OVERRIDES if overrides is None else overrides, width
    )
    chosen.write.mode("overwrite").parquet(f"{out}/mapping")
    return exports.ingest_exports(lines, sources, read_stored(spark, f"{out}/mapping"), width)


def file_readiness(rows: DataFrame, mapping: DataFrame) -> DataFrame:
    """Readiness gate and model scope of every export file on its own.

    A field without a source header is absent: it fails the required fields, while
    checks of its values do not apply. Without order ids every distinct row is an order.
    """
    has = mapping.groupBy("file_id").agg(
        *[F.bool_or((F.col("canonical_field") == f) & F.col("source_header").isNotNull()).alias(f"__has_{f}") for f in (*REQUIRED_FIELDS, "return_event")]
    )
    has = has.select(F.col("file_id").cast("string").alias(ORG), *[c for c in has.columns if c != "file_id"])
    lines = rows.select(F.col("file_id").cast("string").alias(ORG), *CANONICAL_FIELDS)
    distinct = dedup.exact_duplicate_drop(lines).join(has.select(ORG, "__has_order_id"), ORG)
    whole_row = F.to_json(F.struct(*CANONICAL_FIELDS))
    named = distinct.withColumn("order_id", F.when(F.col("__has_order_id"), F.col("order_id")).otherwise(whole_row)).drop("__has_order_id")
    profile = quality.organization_profile(rollup.order_level_rollup(named))
    gate = quality.readiness_gate(profile, raw_row_counts(lines)).join(has, ORG)
    dated = F.col("__has_order_date")
    complete = dated & F.col("__has_order_id") & F.col("__has_amount") & F.col("__has_return_event")
    gate = gate.withColumns(
        {
            "n_labeled": F.when(dated, F.col("n_labeled")).otherwise(F.lit(0).cast("bigint")),
            "history_days": F.when(dated, F.col("history_days")),
            "fail_required": F.col("fail_required") | ~complete,
            "fail_dates": F.col("fail_dates") & dated,
            "fail_non_numeric": F.col("fail_non_numeric") & F.col("__has_amount"),
            "fail_labels": F.col("fail_labels") | ~dated,
            "fail_history": F.col("fail_history") | ~dated,
        }
    )
    flags = [flag for flag, _ in quality.READINESS_CHECKS]
    failed = F.greatest(*flags)
    gate = gate.withColumn("status", F.when(failed, F.lit("NOT_READY")).otherwise(F.lit("READY")))
    scope = quality.model_scope_decision(gate).select(ORG, "scope")
    return gate.join(scope, ORG).select(
        F.col(ORG).cast("bigint").alias("file_id"), "status", "scope", "n_raw_rows", "n_orders", "n_labeled", "history_days", *flags
    )


def export_import_readiness(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Import every export and decide whether its data is ready for modelling. The
    decisions go to the tenant result store under the file's id, with its name."""
    out = out or new_run_folder(spark, "import_readiness")
    lines, sources = read_table(spark, root, "export_lines"), read_table(spark, root, "data_sources")
    width = exports.header_width(lines)
    exports.column_mapping(lines, width).write.mode("overwrite").parquet(f"{out}/mapping")
    mapping = read_stored(spark, f"{out}/mapping")
    exports.ingest_exports(lines, sources, mapping, width).write.mode("overwrite").parquet(f"{out}/rows")
    rows = read_stored(spark, f"{out}/rows")
    owners = rows.groupBy("file_id").agg(F.max(ORG).alias(ORG))
    names = lines.groupBy("file_id").agg(F.max("file_name").alias("file_name"))
    decided = file_readiness(rows, mapping).join(owners, "file_id").join(names, "file_id")
    decided.write.mode("overwrite").parquet(f"{out}/decisions")
    decided = read_stored(spark, f"{out}/decisions")
    records = tenant_store.as_records(decided.where(F.col(ORG).isNotNull()), "import_decision", F.col("file_id"))
    tenant_store.store_records(records, f"{out}/result_store")
    return decided.select("file_id", ORG, *[c for c in decided.columns if c not in ("file_id", ORG, "file_name")])


def _imported(rows: DataFrame, kind: str, labels: F.Column, refunds: F.Column) -> DataFrame:
    return rows.groupBy("data_source_id").agg(
        F.lit(kind).alias("kind"), F.count(F.lit(1)).alias("n_rows"), F.bool_or(labels).alias("labels"), F.bool_or(refunds).alias("refunds")
    )


def data_source_import_status(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rows imported per connected source, their latest arrival, and whether they tell
    returns and refunds. Each status goes to the tenant result store."""
    out = out or new_run_folder(spark, "source_status")
    sources, lines, pages = (read_table(spark, root, t) for t in ("data_sources", "export_lines", "gateway_pages"))
    width = exports.header_width(lines)
    mapping = exports.column_mapping(lines, width)
    refunds = mapping.where("canonical_field = 'refund_event'").select("file_id", F.col("source_header").isNotNull().alias("__refunds"))
    rows = exports.ingest_exports(lines, sources, mapping, width, keep=("data_source_id",)).join(refunds, "file_id", "left")
    payments = pages.where("entity = 'payment'").select("data_source_id", F.explode("items"))
    no = F.lit(False)
    imported = (
        _imported(rows, "generic_csv", F.col("return_event").isNotNull(), F.col("__refunds"))
        .union(_imported(read_table(spark, root, "marketplace_orders"), "marketplace_export", marketplace.status_to_return(F.col("status")).isNotNull(), no))
        .union(_imported(payments, "payment_gateway", no, F.lit(True)))
    )
    received = lines.groupBy("data_source_id").agg(F.lit("generic_csv").alias("kind"), F.max("received_at").alias("last_received_at")).union(
        pages.groupBy("data_source_id").agg(F.lit("payment_gateway").alias("kind"), F.max("fetched_at"))
    )
    known = sources.where(F.col("kind").isin("generic_csv", "marketplace_export", "payment_gateway")).select("data_source_id", ORG, "kind")
    keys = ["data_source_id", "kind"]
    status = known.join(imported, keys, "left").join(received, keys, "left").select(
        "data_source_id", ORG, "kind",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("labels", no).alias("return_labels_available"),
        F.coalesce("refunds", no).alias("refund_signals_available"),
        "last_received_at",
    )
    status.write.mode("overwrite").parquet(f"{out}/status")
    status = read_stored(spark, f"{out}/status")
    tenant_store.store_records(tenant_store.as_records(status, "data_sources", F.col("data_source_id")), f"{out}/result_store")
    return status
