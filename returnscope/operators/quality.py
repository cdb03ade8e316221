"""Data readiness: validity, feature contract, label lifecycle and the gate.

All measures of one organization come from one aggregation over its
order-level rows (``organization_profile``); the per-field contract is that
row unpivoted. Label states are plain column expressions of the order, its
age and the return window, with an explicit ``as_of``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnscope.functions.columns import elapsed_days, ratio, ratio_or_zero, round_half_away
from returnscope.schema import FIELD_TIERS, ORG

DEFAULT_AS_OF = dt.datetime(2026, 7, 15)
RETURN_WINDOW_DAYS = 30
NOT_USABLE_MISSING_FRACTION = 0.8

# Readiness limits: labelled orders, orders and days of history.
MIN_LABELED_ORDERS = 100
MIN_ORDERS = 200
MIN_HISTORY_DAYS = 30

# Limits for a merchant-specific model.
MERCHANT_MIN_ORDERS = 1000
MERCHANT_MIN_LABELED = 500
MERCHANT_MIN_HISTORY_DAYS = 90


def _ts(value) -> F.Column:
    """A timestamp literal from a datetime or an ISO text."""
    return F.lit(value).cast("timestamp")


def label_lifecycle_state(orders: DataFrame, as_of=DEFAULT_AS_OF, return_window_days: int = RETURN_WINDOW_DAYS) -> DataFrame:
    """Add ``age_days`` and ``label_state`` (RETURNED / NO_RETURN / PENDING).

    A NULL return_event whose window has closed counts as NO_RETURN.
    """
    age = elapsed_days(_ts(as_of), F.col("order_date"))
    state = (
        F.when(F.col("return_event"), F.lit("RETURNED"))
        .when(F.col("order_date").isNull(), F.lit("PENDING"))
        .when(age < return_window_days, F.lit("PENDING"))
        .otherwise(F.lit("NO_RETURN"))
    )
    return orders.withColumn("age_days", age).withColumn("label_state", state)


def lifecycle_summary(states: DataFrame) -> DataFrame:
    """Orders per label state and the share with a final label, per organization."""
    return states.groupBy(ORG).agg(
        F.count_if(F.col("label_state") == "RETURNED").cast("bigint").alias("n_returned"),
        F.count_if(F.col("label_state") == "NO_RETURN").cast("bigint").alias("n_no_return"),
        F.count_if(F.col("label_state") == "PENDING").cast("bigint").alias("n_pending"),
        F.count(F.lit(1)).cast("bigint").alias("n_total"),
        F.count_if(F.col("return_event").isNull()).cast("bigint").alias("n_null_label"),
    ).withColumn(
        "target_completeness", ratio_or_zero(F.col("n_returned") + F.col("n_no_return"), F.col("n_total"))
    ).select(ORG, "n_returned", "n_no_return", "n_pending", "n_total", "target_completeness", "n_null_label")


def supervised_orders(states: DataFrame) -> DataFrame:
    """Orders whose label is final (not PENDING), the rows a model may learn from."""
    return states.filter(F.col("label_state") != "PENDING").select(
        ORG, "order_id", "order_date", "amount", "return_event", "label_state"
    )


def organization_profile(orders: DataFrame, as_of=DEFAULT_AS_OF, return_window_days: int = RETURN_WINDOW_DAYS) -> DataFrame:
    """One row per organization with every readiness measure of its orders.

    A missing target column counts as all-unknown labels for the label
    states, while the contract still sees the field as absent.
    """
    fields = [f for f, _ in FIELD_TIERS if f in orders.columns]
    if "return_event" not in orders.columns:
        orders = orders.withColumn("return_event", F.lit(None).cast("boolean"))
    states = label_lifecycle_state(orders, as_of, return_window_days)
    return states.groupBy(ORG).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_orders"),
        F.count_if(F.col("order_date").isNull()).cast("bigint").alias("n_invalid_dates"),
        F.min("order_date").alias("min_order_date"),
        F.max("order_date").alias("max_order_date"),
        F.count_if(F.col("amount").isNull()).cast("bigint").alias("n_invalid_amounts"),
        F.count_if(F.col("amount") < 0).cast("bigint").alias("n_negative_amounts"),
        F.bool_or(F.col("order_id").isNull()).alias("any_null_id"),
        F.count_if(F.col("label_state") == "RETURNED").cast("bigint").alias("n_returned"),
        F.count_if(F.col("label_state") == "NO_RETURN").cast("bigint").alias("n_no_return"),
        *[F.avg(F.col(f).isNull().cast("double")).alias(f"__missing_{f}") for f in fields],
    )


def date_validity(profile: DataFrame) -> DataFrame:
    return profile.select(
        ORG,
        F.col("n_orders").alias("n_rows"),
        "n_invalid_dates",
        round_half_away(ratio("n_invalid_dates", "n_orders"), 4).alias("pct_invalid_dates"),
        "min_order_date",
        "max_order_date",
    )


def amount_validity(profile: DataFrame) -> DataFrame:
    return profile.select(
        ORG,
        "n_invalid_amounts",
        round_half_away(ratio("n_invalid_amounts", "n_orders"), 4).alias("pct_invalid_amounts"),
        "n_negative_amounts",
    )


def history_span_days(profile: DataFrame) -> DataFrame:
    return profile.select(ORG, elapsed_days("max_order_date", "min_order_date").alias("history_days"))


def feature_contract_status(profile: DataFrame, require_target: bool = True) -> DataFrame:
    """Status of each of the 12 contract fields per organization.

    Absent field: REQUIRED_MISSING (required, or target when required) or
    NOT_AVAILABLE; null share >= 0.8: NOT_USABLE; else the tier's status.
    """
    rows = []
    for field, tier in FIELD_TIERS:
        present = f"__missing_{field}" in profile.columns
        missing = F.col(f"__missing_{field}") if present else F.lit(1.0)
        if tier == "required" or (tier == "target" and require_target):
            present_status, absent_status = "REQUIRED", "REQUIRED_MISSING"
        elif tier == "recommended":
            present_status, absent_status = "RECOMMENDED", "NOT_AVAILABLE"
        else:
            present_status, absent_status = "OPTIONAL", "NOT_AVAILABLE"
        if present:
            status = F.when(missing >= NOT_USABLE_MISSING_FRACTION, F.lit("NOT_USABLE")).otherwise(F.lit(present_status))
        else:
            status = F.lit(absent_status)
        rows.append(
            F.struct(
                F.lit(field).alias("field"),
                F.lit(tier).alias("tier"),
                F.coalesce(missing, F.lit(1.0)).cast("double").alias("missing_fraction"),
                status.alias("status"),
            )
        )
    return profile.select(ORG, F.explode(F.array(*rows)).alias("f")).select(ORG, "f.*")


def readiness_level(contract: DataFrame) -> DataFrame:
    """NOT_READY / PARTIALLY_SUPPORTED / FULLY_SUPPORTED from contract statuses."""
    core = F.col("tier").isin("required", "target") & F.col("status").isin("NOT_USABLE", "REQUIRED_MISSING")
    extra = F.col("tier").isin("recommended", "optional") & F.col("status").isin("NOT_USABLE", "NOT_AVAILABLE")
    return contract.groupBy(ORG).agg(
        F.bool_or(core).alias("__core"),
        F.bool_or(extra).alias("__extra"),
        F.count_if(F.col("status") == "NOT_USABLE").cast("bigint").alias("n_unusable_fields"),
    ).select(
        ORG,
        F.when(F.col("__core"), F.lit("NOT_READY"))
        .when(F.col("__extra"), F.lit("PARTIALLY_SUPPORTED"))
        .otherwise(F.lit("FULLY_SUPPORTED"))
        .alias("readiness"),
        "n_unusable_fields",
    )


READINESS_CHECKS = (
    ("fail_required", "a required field or the target is not usable"),
    ("fail_dates", "some orders have no valid order date"),
    ("fail_non_numeric", "some order amounts are missing or not numeric"),
    ("fail_negative", "some order amounts are negative"),
    ("fail_null_id", "some orders have no order id"),
    ("fail_labels", f"fewer than {MIN_LABELED_ORDERS} orders have a final label"),
    ("fail_orders", f"fewer than {MIN_ORDERS} orders"),
    ("fail_history", f"less than {MIN_HISTORY_DAYS} days of order history"),
)


def readiness_gate(profile: DataFrame, raw_counts: DataFrame, require_target: bool = True) -> DataFrame:
    """READY / NOT_READY per organization with every failed check as a flag
    and a ``reasons`` array of plain-language failures."""
    contract = feature_contract_status(profile, require_target)
    core_bad = F.col("tier").isin("required", "target") & F.col("status").isin("NOT_USABLE", "REQUIRED_MISSING")
    required = contract.groupBy(ORG).agg(F.bool_or(core_bad).alias("fail_required"))
    level = readiness_level(contract)
    history = elapsed_days("max_order_date", "min_order_date")
    base = profile.join(required, ORG, "left").join(level, ORG, "left").join(raw_counts, ORG, "left")
    base = base.select(
        ORG,
        "readiness",
        F.coalesce("n_raw_rows", F.lit(0)).cast("bigint").alias("n_raw_rows"),
        "n_orders",
        (F.col("n_returned") + F.col("n_no_return")).cast("bigint").alias("n_labeled"),
        history.alias("history_days"),
        F.coalesce("fail_required", F.lit(False)).alias("fail_required"),
        (F.col("n_invalid_dates") > 0).alias("fail_dates"),
        (F.col("n_invalid_amounts") > 0).alias("fail_non_numeric"),
        (F.col("n_negative_amounts") > 0).alias("fail_negative"),
        F.coalesce("any_null_id", F.lit(False)).alias("fail_null_id"),
        (
            (F.col("n_returned") + F.col("n_no_return") < MIN_LABELED_ORDERS)
            if require_target
            else F.lit(False)
        ).alias("fail_labels"),
        (F.col("n_orders") < MIN_ORDERS).alias("fail_orders"),
        F.coalesce(history < MIN_HISTORY_DAYS, F.lit(True)).alias("fail_history"),
    )
    failed = None
    for flag, _ in READINESS_CHECKS:
        failed = F.col(flag) if failed is None else failed | F.col(flag)
    reasons = F.array_compact(F.array(*[F.when(F.col(flag), F.lit(text)) for flag, text in READINESS_CHECKS]))
    return base.select(
        ORG,
        F.when(failed, F.lit("NOT_READY")).otherwise(F.lit("READY")).alias("status"),
        F.when(failed, F.lit("NOT_READY")).otherwise(F.col("readiness")).alias("readiness_label"),
        "n_raw_rows",
        "n_orders",
        "n_labeled",
        "history_days",
        *[flag for flag, _ in READINESS_CHECKS],
        reasons.alias("reasons"),
    )


def model_scope_decision(gate: DataFrame) -> DataFrame:
    """Abstain, merchant-specific model or global baseline per organization."""
    merchant = (
        (F.col("n_orders") >= MERCHANT_MIN_ORDERS)
        & (F.col("n_labeled") >= MERCHANT_MIN_LABELED)
        & F.coalesce(F.col("history_days") >= MERCHANT_MIN_HISTORY_DAYS, F.lit(False))
    )
    scope = (
        F.when(F.col("status") == "NOT_READY", F.lit("INSUFFICIENT_DATA"))
        .when(merchant, F.lit("MERCHANT_SPECIFIC"))
        .otherwise(F.lit("GLOBAL_BASELINE"))
    )
    reason = (
        F.when(
            F.col("status") == "NOT_READY",
            F.concat(F.lit("Data is not ready for modelling: "), F.array_join("reasons", "; "), F.lit(".")),
        )
        .when(
            merchant,
            F.format_string(
                "Enough own history for a merchant-specific model (%d orders, %d labelled, %d days).",
                "n_orders",
                "n_labeled",
                "history_days",
            ),
        )
        .otherwise(
            F.format_string(
                "Too little own history for a merchant-specific model (%d orders, %d labelled); using the global baseline.",
                "n_orders",
                "n_labeled",
            )
        )
    )
    return gate.select(ORG, scope.alias("scope"), reason.alias("reason"))
