"""Jobs for segment diagnosis, before/after verification, drift and the
order risk table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnscope.functions.columns import join_null_safe
from returnscope.operators import diagnosis, drift, quality, risk
from returnscope.plans.modeling import DEFAULT_THRESHOLD, split_orders, test_rows
from returnscope.plans.orders import order_level_orders, stored_orders
from returnscope.schema import DIAGNOSIS_DIMENSIONS, ORG
from returnscope.session import new_run_folder, read_stored
from returnscope.sources import tenant_store
from returnscope.sources.tables import read_table


def labelled_orders(orders: DataFrame) -> DataFrame:
    """Orders with a final, non-null label and all order attributes."""
    states = quality.label_lifecycle_state(orders)
    return states.filter((F.col("label_state") != "PENDING") & F.col("return_event").isNotNull())


def diagnosis_of(spark: SparkSession, root: str) -> DataFrame:
    return diagnosis.segment_diagnosis(labelled_orders(order_level_orders(spark, root)))


def split_attribute_rows(orders: DataFrame) -> DataFrame:
    """Orders of the temporal split with their side (reference = train,
    current = test) and the order attributes drift compares."""
    parts = split_orders(orders).select(ORG, "order_id", "split")
    attrs = orders.select(ORG, "order_id", "return_event", "amount", *DIAGNOSIS_DIMENSIONS)
    return join_null_safe(parts, attrs, [ORG, "order_id"], "left").withColumn("side", drift.side_of())


# --- registered jobs -------------------------------------------------------


def segment_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    return diagnosis_of(spark, root)


def top_finding(spark: SparkSession, root: str) -> DataFrame:
    return diagnosis.top_finding(diagnosis_of(spark, root))


def top_findings_per_dimension(spark: SparkSession, root: str) -> DataFrame:
    return diagnosis.top_findings_per_dimension(diagnosis_of(spark, root))


def finding_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return diagnosis.finding_recommendations(diagnosis.top_finding(diagnosis_of(spark, root)))


def segment_before_counts(spark: SparkSession, root: str) -> DataFrame:
    test = test_rows(spark, root).withColumnRenamed("y", "return_event")
    finding = diagnosis.top_finding(diagnosis.segment_diagnosis(test))
    return diagnosis.segment_before_counts(test, finding)


def before_after_verification(spark: SparkSession, root: str) -> DataFrame:
    rows = labelled_orders(order_level_orders(spark, root))
    return diagnosis.before_after_verification(rows, read_table(spark, root, "interventions"))


def return_rate_drift(spark: SparkSession, root: str) -> DataFrame:
    return drift.return_rate_drift(split_attribute_rows(stored_orders(spark, root)))


def amount_distribution_drift(spark: SparkSession, root: str) -> DataFrame:
    return drift.amount_distribution_drift(split_attribute_rows(stored_orders(spark, root)))


def amount_drift_approximate(spark: SparkSession, root: str) -> DataFrame:
    return drift.amount_distribution_drift(split_attribute_rows(stored_orders(spark, root)), approximate=True)


def categorical_drift(spark: SparkSession, root: str) -> DataFrame:
    return drift.categorical_drift(split_attribute_rows(stored_orders(spark, root)))


def missingness_drift(spark: SparkSession, root: str) -> DataFrame:
    return drift.missingness_drift(split_attribute_rows(stored_orders(spark, root)))


def drift_report_of(orders: DataFrame, out: str | None = None) -> DataFrame:
    """All drift signals; the split rows are written once under ``out`` when
    given, since the four signals each read them."""
    rows = split_attribute_rows(orders)
    if out is not None:
        rows.write.mode("overwrite").partitionBy(ORG).parquet(f"{out}/split_rows")
        rows = read_stored(orders.sparkSession, f"{out}/split_rows")
    return drift.drift_report(
        drift.return_rate_drift(rows),
        drift.amount_distribution_drift(rows),
        drift.categorical_drift(rows),
        drift.missingness_drift(rows),
    )


def drift_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Drift report per organization, written once and stored in the tenant
    result store."""
    out = out or new_run_folder(spark, "drift_report")
    drift_report_of(stored_orders(spark, root, out), out).write.mode("overwrite").parquet(f"{out}/report")
    report = read_stored(spark, f"{out}/report")
    tenant_store.store_records(tenant_store.as_records(report, "drift_report", F.col(ORG)), f"{out}/result_store")
    return report


def order_risk_table_of(scored: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Risk table of scored test rows; flagged segments come from the
    diagnosis of the same rows (practical significance only)."""
    labelled = scored.withColumnRenamed("y", "return_event")
    flagged = diagnosis.segment_diagnosis(labelled).filter(F.col("practically_significant")).select(ORG, "dimension", "segment")
    return risk.order_risk_table(scored, flagged, threshold)


def order_risk_table(spark: SparkSession, root: str, out: str | None = None, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Risk table of the test orders, written once (partitioned by
    organization) and stored per tenant in the result store."""
    out = out or new_run_folder(spark, "order_risk_table")
    order_risk_table_of(test_rows(spark, root), threshold).write.mode("overwrite").partitionBy(ORG).parquet(f"{out}/table")
    table = read_stored(spark, f"{out}/table")
    tenant_store.store_records(tenant_store.as_records(table, "order_risk_result", F.col("order_id")), f"{out}/result_store")
    return table.select(*risk.RISK_TABLE_COLUMNS)


def risk_level_counts(spark: SparkSession, root: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    return risk.risk_level_counts(order_risk_table_of(test_rows(spark, root), threshold))

