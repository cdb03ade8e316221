"""Column expressions shared by the operators (all JVM-side built-ins)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def col_or_name(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(numerator: Column, denominator: int) -> Column:
    """Exact integer floor division of a bigint column (rounds towards -inf)."""
    d = F.lit(denominator)
    return ((numerator - F.pmod(numerator, d)) / d).cast("bigint")


def elapsed_days(later, earlier) -> Column:
    """Whole elapsed days between two timestamps: floor(seconds / 86400).

    Unlike a calendar-date difference, 23:00 to 01:00 the next day is 0.
    """
    diff = F.unix_micros(col_or_name(later).cast("timestamp")) - F.unix_micros(col_or_name(earlier).cast("timestamp"))
    return floor_div(diff, MICROS_PER_DAY)


def ratio(numerator, denominator) -> Column:
    """numerator / denominator as double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(col_or_name(numerator).cast("double"), col_or_name(denominator).cast("double"))


def ratio_or_zero(numerator, denominator) -> Column:
    return F.coalesce(ratio(numerator, denominator), F.lit(0.0))


def round_half_away(c, digits: int) -> Column:
    """Round half away from zero (Spark's ``round`` is HALF_UP on magnitudes)."""
    return F.round(col_or_name(c), digits)


def exact_money(c) -> Column:
    """Money as an exact decimal so that sums do not depend on row order."""
    return col_or_name(c).cast("decimal(32,6)")


def nonnull_array(*items: Column) -> Column:
    """Array of the non-null items, in the given order."""
    return F.array_compact(F.array(*items))


def grade_drift(diff) -> Column:
    """Grade an absolute difference: < 0.05 NORMAL, < 0.15 MILD, else SIGNIFICANT."""
    d = col_or_name(diff)
    return (
        F.when(d.isNull(), F.lit("NORMAL"))
        .when(d < 0.05, F.lit("NORMAL"))
        .when(d < 0.15, F.lit("MILD_DRIFT"))
        .otherwise(F.lit("SIGNIFICANT_DRIFT"))
    )


def join_null_safe(left, right, keys, how: str = "inner"):
    """Join on ``keys`` treating NULL as equal to NULL; keys appear once.

    The right side's keys are renamed first, so joining two frames derived
    from the same source is never ambiguous.
    """
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"__r_{k}"))
        cond = c if cond is None else cond & c
    joined = left.join(renamed, cond, how)
    if how in ("right", "right_outer"):
        for k in keys:
            joined = joined.withColumn(k, F.col(f"__r_{k}"))
    elif how in ("full", "outer", "full_outer"):
        for k in keys:
            joined = joined.withColumn(k, F.coalesce(F.col(k), F.col(f"__r_{k}")))
    return joined.drop(*[f"__r_{k}" for k in keys])


def null_safe_join_condition(left, right, keys) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond
