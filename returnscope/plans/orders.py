"""Jobs over the canonical order lines of a data folder: duplicates,
granularity, order roll-up and data readiness.

Each job takes ``(spark, root)``, reads the tables under ``root`` and returns
a DataFrame; jobs whose result is a stored table also write it to ``out``
(a fresh folder in the shared store when not given).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnscope.operators import dedup, quality, rollup
from returnscope.schema import ORG
from returnscope.session import new_run_folder, read_stored
from returnscope.sources.tables import order_lines


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    return dedup.exact_duplicate_drop(order_lines(spark, root))


def order_level_orders(spark: SparkSession, root: str) -> DataFrame:
    """Exact copies dropped, then lines rolled up to one row per order, review texts included."""
    return stored_orders(spark, root, texts=True)


def stored_orders(spark: SparkSession, root: str, out: str | None = None, *, texts: bool = False) -> DataFrame:
    """Order-level orders from grouped lines that are written once and read back.

    The raw lines are scanned, de-duplicated and grouped once, however many
    branches of a job use the orders (branches prune different columns, which
    defeats exchange reuse). Review texts are stored only if asked for.
    """
    out = out or new_run_folder(spark, "orders")
    grouped = rollup.grouped_distinct_lines(order_lines(spark, root))
    (grouped if texts else grouped.drop("review_text")).write.mode("overwrite").parquet(f"{out}/orders")
    return rollup.with_amounts(read_stored(spark, f"{out}/orders"))


def profile(spark: SparkSession, root: str, as_of=quality.DEFAULT_AS_OF) -> DataFrame:
    return quality.organization_profile(order_level_orders(spark, root), as_of)


def label_states(spark: SparkSession, root: str, as_of=quality.DEFAULT_AS_OF, return_window_days: int = quality.RETURN_WINDOW_DAYS) -> DataFrame:
    return quality.label_lifecycle_state(order_level_orders(spark, root), as_of, return_window_days)


def supervised(spark: SparkSession, root: str) -> DataFrame:
    return quality.supervised_orders(label_states(spark, root))


# --- registered jobs -------------------------------------------------------


def exact_duplicate_drop(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Distinct order lines; the dropped count per organization is written
    to ``<out>/dropped_counts``. One aggregation serves both."""
    out = out or new_run_folder(spark, "exact_duplicate_drop")
    dedup.count_copies(order_lines(spark, root)).write.mode("overwrite").parquet(f"{out}/copies")
    copies = read_stored(spark, f"{out}/copies")
    dedup.dropped_duplicate_counts(copies).write.mode("overwrite").parquet(f"{out}/dropped_counts")
    return copies.drop("__copies")


def duplicate_classification(spark: SparkSession, root: str) -> DataFrame:
    return dedup.duplicate_classification(order_lines(spark, root))


def duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    return dedup.duplicate_report(order_lines(spark, root))


def granularity_report(spark: SparkSession, root: str) -> DataFrame:
    return dedup.granularity_report(deduplicated_lines(spark, root))


def order_level_rollup(spark: SparkSession, root: str) -> DataFrame:
    return order_level_orders(spark, root)


def date_validity(spark: SparkSession, root: str) -> DataFrame:
    return quality.date_validity(profile(spark, root))


def amount_validity(spark: SparkSession, root: str) -> DataFrame:
    return quality.amount_validity(profile(spark, root))


def history_span_days(spark: SparkSession, root: str) -> DataFrame:
    return quality.history_span_days(profile(spark, root))


def feature_contract_status(spark: SparkSession, root: str, require_target: bool = True) -> DataFrame:
    return quality.feature_contract_status(profile(spark, root), require_target)


def readiness_level(spark: SparkSession, root: str) -> DataFrame:
    return quality.readiness_level(quality.feature_contract_status(profile(spark, root), True))


def label_lifecycle_state(spark: SparkSession, root: str) -> DataFrame:
    return label_states(spark, root).select(ORG, "order_id", "label_state", "age_days")


def lifecycle_summary(spark: SparkSession, root: str) -> DataFrame:
    return quality.lifecycle_summary(label_states(spark, root))


def supervised_orders(spark: SparkSession, root: str) -> DataFrame:
    return supervised(spark, root)


def raw_row_counts(lines: DataFrame) -> DataFrame:
    return lines.groupBy(ORG).agg(F.count(F.lit(1)).cast("bigint").alias("n_raw_rows"))


def readiness_gate_tables(
    spark: SparkSession, root: str, out: str, as_of=quality.DEFAULT_AS_OF, table: str | Sequence[str] = "order_lines"
) -> tuple[DataFrame, DataFrame]:
    """Write the grouped order lines and the readiness report; return the
    order-level orders and the report, both read back from the store."""
    lines = order_lines(spark, root, table)
    rollup.grouped_distinct_lines(lines).write.mode("overwrite").partitionBy(ORG).parquet(f"{out}/orders")
    orders = rollup.with_amounts(read_stored(spark, f"{out}/orders"))
    gate = quality.readiness_gate(quality.organization_profile(orders, as_of), raw_row_counts(lines))
    gate.write.mode("overwrite").parquet(f"{out}/readiness_report")
    return orders, read_stored(spark, f"{out}/readiness_report")


def readiness_gate(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or new_run_folder(spark, "readiness_gate")
    _, report = readiness_gate_tables(spark, root, out)
    return report.drop("reasons")


def model_scope_decision(spark: SparkSession, root: str) -> DataFrame:
    orders = order_level_orders(spark, root)
    gate = quality.readiness_gate(quality.organization_profile(orders), raw_row_counts(order_lines(spark, root)))
    return quality.model_scope_decision(gate)
