"""Collapse order lines into one row per order.

Amounts are summed exactly (decimal), outcome flags are ANY over the non-null
values (NULL when all are NULL), order_date is the earliest and return_date
the latest, and every other attribute survives only when all non-null values
agree. Everything is one partial-aggregable group-by on
(organization_id, order_id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from returnscope.functions.columns import exact_money
from returnscope.operators.dedup import exact_duplicate_drop
from returnscope.schema import ORG, ORDER_LINE_COLUMNS, OUTCOME_FIELDS

_SPECIAL = {ORG, "order_id", "amount", "order_date", "return_date", *OUTCOME_FIELDS}


def _agreed(c: str):
    return F.when(F.min(c) == F.max(c), F.min(c)).alias(c)


def order_level_rollup(deduped: DataFrame) -> DataFrame:
    """One row per (organization_id, order_id); null order ids form one order.

    An organization without a repeated order id passes unchanged (a lone line
    keeps a NULL amount); elsewhere the amount of an order whose lines all
    lack one is 0. The amounts read the grouped lines twice: of a large table,
    store ``grouped_lines`` first and take ``with_amounts`` of what was stored.
    """
    return with_amounts(grouped_lines(deduped))


def grouped_lines(deduped: DataFrame) -> DataFrame:
    """One row per order with its number of lines and, still undecided, its amount as a sum and as a single value."""
    columns = [c for c in ORDER_LINE_COLUMNS if c in deduped.columns]
    aggs = []
    for c in columns:
        if c in (ORG, "order_id"):
            continue
        if c == "amount":
            aggs.append(F.sum(exact_money("amount")).alias("__amount_sum"))
            aggs.append(F.max("amount").alias("__amount_one"))
            aggs.append(F.count(F.lit(1)).alias("__n_lines"))
        elif c == "order_date":
            aggs.append(F.min(c).alias(c))
        elif c == "return_date":
            aggs.append(F.max(c).alias(c))
        elif c in OUTCOME_FIELDS:
            aggs.append(F.bool_or(c).alias(c))
        else:
            aggs.append(_agreed(c))
    return deduped.groupBy(ORG, "order_id").agg(*aggs)


def grouped_distinct_lines(lines: DataFrame) -> DataFrame:
    """``grouped_lines`` after exact copies are dropped, with one shuffle for both.

    Copies have the same order id, so they meet where the lines of their order do. Lines
    without an id may be a large part of a table: they are dealt by all their columns first.
    """
    named = lines.where(F.col("order_id").isNotNull()).repartition(ORG, "order_id")
    nameless = lines.where(F.col("order_id").isNull())
    # Numbering copies needs the sort by order that grouping needs anyway, and no table of all lines in memory.
    rest = [c for c in lines.columns if c not in (ORG, "order_id")]
    copies = Window.partitionBy(ORG, "order_id", *rest).orderBy(F.lit(1))
    distinct = named.withColumn("__copy", F.row_number().over(copies)).where("__copy = 1").drop("__copy")
    return grouped_lines(distinct).union(grouped_lines(exact_duplicate_drop(nameless)))


def with_amounts(orders: DataFrame) -> DataFrame:
    """Settle the amounts of ``grouped_lines`` by whether the organization's data is at line-item level."""
    present = {*orders.columns, *(["amount"] if "__amount_sum" in orders.columns else [])}
    columns = [c for c in ORDER_LINE_COLUMNS if c in present]
    # Organizations whose data is at line-item level: one row per tenant. Without the broadcast, a large
    # table's orders would be dealt by organization, and one task would read all orders of the largest.
    line_level = (
        orders.groupBy(ORG)
        .agg(F.max("__n_lines").alias("__max_lines"))
        .select(ORG, (F.col("__max_lines") > 1).alias("__line_level"))
    )
    rolled = orders.join(F.broadcast(line_level), ORG, "left")
    amount = (
        F.when(F.col("__line_level"), F.coalesce(F.col("__amount_sum").cast("double"), F.lit(0.0)))
        .otherwise(F.col("__amount_one"))
    )
    return rolled.select(*[amount.alias("amount") if c == "amount" else F.col(c) for c in columns])
