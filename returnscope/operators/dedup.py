"""Duplicates and granularity of canonical order lines.

Exact copies are dropped, repeated order ids are classified (line items of
one order, conflicting outcomes, or a benign repeat) and the granularity of
each organization's data is detected. All steps are single aggregations with
map-side partial aggregation; nothing is collected per organization.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnscope.operators.windows import top_k_per_group
from returnscope.schema import ORG, OUTCOME_FIELDS


def count_copies(lines: DataFrame) -> DataFrame:
    """One row per distinct line with ``__copies`` = how often it occurs.

    Null equals null and text compares exactly. Both the de-duplicated rows
    and the dropped counts derive from this one aggregation.
    """
    return lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("__copies"))


def exact_duplicate_drop(lines: DataFrame) -> DataFrame:
    """Rows equal in every column collapse to one copy; columns unchanged."""
    return lines.dropDuplicates()


def dropped_duplicate_counts(copies: DataFrame) -> DataFrame:
    """Per organization: rows dropped as exact copies (from ``count_copies``)."""
    return copies.groupBy(ORG).agg(
        F.sum(F.col("__copies") - 1).cast("bigint").alias("n_exact_duplicate_rows"),
        F.sum("__copies").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_distinct_rows"),
    )


def duplicate_classification(lines: DataFrame) -> DataFrame:
    """Classify each (organization, order_id) occurring on more than one raw row.

    line_item: as many distinct product ids (null is a value) as rows;
    conflict: some outcome has two different non-null values; else repeat.
    """
    flags = [(F.max(c) != F.min(c)).alias(f"__conflict_{c}") for c in OUTCOME_FIELDS]
    groups = lines.groupBy(ORG, "order_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        (F.countDistinct("product_id") + F.max(F.col("product_id").isNull().cast("int"))).cast("bigint").alias("n_products"),
        *flags,
    )
    any_conflict = None
    for c in OUTCOME_FIELDS:
        flag = F.coalesce(F.col(f"__conflict_{c}"), F.lit(False))
        any_conflict = flag if any_conflict is None else any_conflict | flag
    return groups.filter(F.col("n_rows") > 1).select(
        ORG,
        "order_id",
        "n_rows",
        "n_products",
        F.when(F.col("n_products") == F.col("n_rows"), F.lit("line_item"))
        .when(any_conflict, F.lit("conflict"))
        .otherwise(F.lit("repeat"))
        .alias("duplicate_class"),
    )


def duplicate_report(lines: DataFrame, max_examples: int = 50) -> DataFrame:
    """Per organization: exact duplicate rows, repeated order ids by class and
    the first ``max_examples`` conflicting order ids in binary order."""
    dropped = dropped_duplicate_counts(count_copies(lines)).select(ORG, "n_exact_duplicate_rows")
    classes = duplicate_classification(lines)
    totals = classes.groupBy(ORG).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_duplicate_groups"),
        F.count_if(F.col("duplicate_class") == "line_item").cast("bigint").alias("n_line_item_groups"),
        F.count_if(F.col("duplicate_class") == "conflict").cast("bigint").alias("n_conflict_groups"),
    )
    conflicts = classes.filter((F.col("duplicate_class") == "conflict") & F.col("order_id").isNotNull()).select(ORG, "order_id")
    first = top_k_per_group(conflicts, [ORG], [F.col("order_id")], max_examples, salt_from=["order_id"])
    examples = first.groupBy(ORG).agg(F.array_sort(F.collect_list("order_id")).alias("conflict_examples"))
    out = (
        dropped.join(totals, ORG, "left")
        .join(examples, ORG, "left")
        .select(
            ORG,
            "n_exact_duplicate_rows",
            F.coalesce("n_duplicate_groups", F.lit(0)).cast("bigint").alias("n_duplicate_groups"),
            F.coalesce("n_line_item_groups", F.lit(0)).cast("bigint").alias("n_line_item_groups"),
            F.coalesce("n_conflict_groups", F.lit(0)).cast("bigint").alias("n_conflict_groups"),
            F.coalesce("conflict_examples", F.array().cast("array<string>")).alias("conflict_examples"),
        )
    )
    return out


def granularity_report(deduped: DataFrame) -> DataFrame:
    """Order level or line-item level per organization (null ids are one order)."""
    per_order = deduped.groupBy(ORG, "order_id").agg(F.count(F.lit(1)).alias("n"))
    return per_order.groupBy(ORG).agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_orders"),
        F.max("n").cast("bigint").alias("max_rows_per_order"),
    ).withColumn(
        "granularity",
        F.when(F.col("max_rows_per_order") > 1, F.lit("line_item_level")).otherwise(F.lit("order_level")),
    )
