"""Leakage-safe per-order features.

A label becomes usable by later orders only once it is known: a return at
its return date (if on or after the order), a non-return when the 30-day
window has closed. Historical rates at an order use only labels known
strictly before its order date. The as-of sums are exact running totals
split by periods of time (see also ``windows.running_totals``), so a hot category,
product or the organization-wide prior never lands in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from returnscope.functions.columns import exact_money, join_null_safe
from returnscope.operators.windows import running_totals
from returnscope.schema import FORBIDDEN_FEATURE_FIELDS, HISTORY_DIMENSIONS, ORG

SMOOTHING = 3.0
RETURN_WINDOW_DAYS = 30
ALL_ORDERS = "__all__"
#: The periods of all organizations are dealt into so many parts a shuffle partition; a task holds one part at a time.
PARTS_A_PARTITION = 4

INTERACTIONS = (
    # (feature, (column, value), (column, value)): 1 when both columns equal their values.
    ("is_apparel_merchant", ("category", "Apparel"), ("fulfilment_method", "merchant_fulfilled")),
    ("is_third_party_economy", ("fulfilment_method", "third_party_fulfilled"), ("shipping_service", "Economy")),
)


def label_known_time(orders: DataFrame, window_days: int = RETURN_WINDOW_DAYS) -> DataFrame:
    """Orders with a valid date, with ``label`` (1/0/NULL) and ``known_at``.

    known_at: the return date for a return dated on/after the order; order
    date + window for a non-return; NULL (never known) otherwise.
    """
    dated = orders.filter(F.col("order_date").isNotNull())
    label = F.when(F.col("return_event"), F.lit(1)).when(~F.col("return_event"), F.lit(0)).cast("int")
    known = (
        F.when(
            F.col("return_event") & F.col("return_date").isNotNull() & (F.col("return_date") >= F.col("order_date")),
            F.col("return_date"),
        )
        .when(~F.col("return_event"), F.col("order_date") + F.expr(f"INTERVAL {int(window_days)} DAYS"))
    )
    return dated.withColumn("label", label).withColumn("known_at", known)


def _dimension_rows(df: DataFrame, dims: Sequence[str], with_all: bool) -> F.Column:
    items = [F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dims]
    if with_all:
        items.append(F.struct(F.lit(ALL_ORDERS).alias("dimension"), F.lit(None).cast("string").alias("value")))
    return F.explode(F.array(*items))


def _events(known: DataFrame, dims: Sequence[str], period_unit: str) -> DataFrame:
    """Each order as a question at its date (``known`` 0) and, if its label gets known, as an answer at that time (``known`` 1)."""
    event = lambda at, known, returned: F.struct(
        F.unix_micros(at.cast("timestamp")).alias("at"),
        F.unix_seconds(F.date_trunc(period_unit, at.cast("timestamp"))).alias("period"),
        known.cast("bigint").alias("known"), returned.cast("bigint").alias("returned"),
    )
    answered = F.col("known_at").isNotNull() & F.col("label").isNotNull()
    both = F.array(event(F.col("order_date"), F.lit(0), F.lit(0)), F.when(answered, event(F.col("known_at"), F.lit(1), F.col("label"))))
    rows = known.select(ORG, "order_id", *[F.col(d).cast("string").alias(d) for d in dims], F.explode(F.array_compact(both)).alias("e"))
    return rows.select(ORG, F.when(F.col("e.known") == 0, F.col("order_id")).alias("order_id"), *dims, "e.*")


def _earlier_periods(events: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Labels known before each period in which orders with the same dimension value were placed."""
    sums = events.select(ORG, "period", "known", "returned", _dimension_rows(events, dims, True).alias("d")).groupBy(
        ORG, F.col("d.dimension").alias("dimension"), F.col("d.value").alias("value"), "period"
    ).agg(F.sum("known").alias("known"), F.sum("returned").alias("returned"), (F.min("known") == 0).alias("asked"))
    earlier = Window.partitionBy(ORG, "dimension", "value").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(
        ORG, "dimension", "value", "period", "asked", F.sum("known").over(earlier).alias("known"), F.sum("returned").over(earlier).alias("returned")
    )
    before = before.where(F.col("asked") & (F.col("known") > 0)).drop("asked")
    return before.toDF(*before.columns)  # columns of its own, as it meets the events again


def _codes(*columns: pd.Series) -> np.ndarray:
    """Equal numbers for equal values of some columns put after each other; nulls are equal."""
    return pd.factorize(np.concatenate([c.to_numpy(object) for c in columns]), use_na_sentinel=False)[0].astype(np.int64)


def _running(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum of the values of a group up to each place."""
    order = np.argsort(groups, kind="stable")
    ordered, sums = groups[order], np.cumsum(values[order])
    first = np.append(True, ordered[1:] != ordered[:-1])
    found = np.empty_like(sums)
    found[order] = sums - (sums - values[order])[first][np.cumsum(first) - 1]
    return found


def _as_of_sums(dims: Sequence[str]):
    def summed(events: pd.DataFrame, before: pd.DataFrame) -> pd.DataFrame:
        events = events.sort_values(["at", "known"])  # a label that gets known at the time of an order comes after it
        asked = events["known"].to_numpy() == 0
        found = {c: events.loc[asked, c] for c in (ORG, "order_id")}
        periods = _codes(before["period"], events["period"])
        cells = _codes(before[ORG], events[ORG]) * (periods.max() + 1) + periods
        for dim in (ALL_ORDERS, *dims):
            own = before["dimension"].to_numpy(object) == dim
            groups = cells[np.append(own, np.ones(len(events), bool))]
            if dim != ALL_ORDERS:
                values = _codes(before.loc[own, "value"], events[dim])
                groups = groups * (values.max() + 1) + values
            for measure in ("known", "returned"):
                steps = np.concatenate([before.loc[own, measure].to_numpy(np.int64), events[measure].to_numpy(np.int64)])
                found[f"{measure}_{dim}"] = _running(groups, steps)[own.sum():][asked]
        return pd.DataFrame(found)

    return summed


def historical_rate_columns(
    known: DataFrame, dims: Sequence[str] = HISTORY_DIMENSIONS, smoothing: float = SMOOTHING, bucket_unit: str = "week"
) -> DataFrame:
    """Per order: ``hist_return_rate_<dimension>`` and ``hist_count_<dimension>``, see ``historical_return_rates``.

    Orders and labels are dealt once, by organization and period. What was known before a period
    comes from a table of totals, so no task needs the whole history of an organization or a value.
    """
    events = _events(known, dims, bucket_unit)
    parts = PARTS_A_PARTITION * int(known.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = F.pmod(F.xxhash64(ORG, "period"), F.lit(parts)).alias("part")
    measures = [f"`{m}_{d}` bigint" for d in (ALL_ORDERS, *dims) for m in ("known", "returned")]
    sums = events.select("*", part).groupBy("part").cogroup(_earlier_periods(events, dims).select("*", part).groupBy("part")).applyInPandas(
        _as_of_sums(dims), f"{ORG} string, order_id string, {', '.join(measures)}"
    )
    count, returned = F.col(f"known_{ALL_ORDERS}"), F.col(f"returned_{ALL_ORDERS}")
    m = F.when(count > 0, returned / count).otherwise(F.lit(0.0))
    columns = []
    for d in dims:
        rate = (F.col(f"returned_{d}") + F.lit(smoothing) * m) / (F.col(f"known_{d}") + F.lit(smoothing))
        columns += [rate.cast("double").alias(f"hist_return_rate_{d}"), F.col(f"known_{d}").alias(f"hist_count_{d}")]
    return sums.select(ORG, "order_id", *columns)


def historical_return_rates(
    known: DataFrame,
    dims: Sequence[str] = HISTORY_DIMENSIONS,
    smoothing: float = SMOOTHING,
    bucket_unit: str = "week",
) -> DataFrame:
    """Per order and dimension: smoothed as-of return rate and mature-label count.

    c, s = count and sum of labels of the same organization and dimension
    value known strictly before the order date; C, S the same over the
    organization; m = S / C (0 when C = 0); rate = (s + k m) / (c + k).
    A NULL dimension value is one group of its own.
    """
    found = historical_rate_columns(known, dims, smoothing, bucket_unit)
    each = [
        F.struct(F.lit(d).alias("dimension"), F.col(f"hist_return_rate_{d}").alias("hist_return_rate"), F.col(f"hist_count_{d}").alias("hist_count"))
        for d in dims
    ]
    return found.select(ORG, "order_id", F.inline(F.array(*each)))


def prior_order_history(orders: DataFrame, dims: Sequence[str] = ("customer_id", "product_id")) -> DataFrame:
    """Per order and dimension: earlier orders with the same value and their
    mean amount (NULL amount as 0), in (order_date, order_id) order.

    No earlier order, or a NULL value: count 0 and the organization's mean
    amount over the rows used here. Labels are not involved.
    """
    base = orders.filter(F.col("order_date").isNotNull() & F.col("order_id").isNotNull()).select(
        ORG, "order_id", "order_date", exact_money(F.coalesce(F.col("amount"), F.lit(0.0))).alias("amt"), *dims
    )
    org_mean = base.groupBy(ORG).agg((F.sum("amt").cast("double") / F.count(F.lit(1))).alias("__org_mean"))
    long = base.select(ORG, "order_id", "order_date", "amt", _dimension_rows(base, dims, False).alias("d")).select(
        ORG, "order_id", "order_date", "amt", "d.dimension", "d.value",
        F.lit(1).cast("bigint").alias("one"),
        # A customer has few orders an hour: by month, the table of earlier totals is far smaller than the orders.
        F.date_trunc("month", F.col("order_date").cast("timestamp")).alias("bucket"),
    )
    valued = running_totals(
        long.filter(F.col("value").isNotNull()),
        [ORG, "dimension", "value"], "bucket", [F.col("order_date"), F.col("order_id")], ["one", "amt"],
    )
    unvalued = long.filter(F.col("value").isNull()).select(
        *long.columns, F.lit(0).cast("bigint").alias("cum_one"), F.lit(None).cast(valued.schema["cum_amt"].dataType).alias("cum_amt")
    )
    both = valued.unionByName(unvalued).join(F.broadcast(org_mean), ORG, "left")
    avg_amount = F.when(F.col("cum_one") > 0, F.col("cum_amt").cast("double") / F.col("cum_one")).otherwise(F.col("__org_mean"))
    return both.select(
        ORG, "order_id", "dimension",
        F.col("cum_one").cast("bigint").alias("prior_order_count"),
        avg_amount.alias("prior_avg_amount"),
    )


def order_calendar_amount_features(orders: DataFrame, attributes: Sequence[str] = ()) -> DataFrame:
    """Amount, log amount, weekday (Mon=0), month, hour and interaction flags, after the ``attributes`` to keep."""
    dated = orders.filter(F.col("order_date").isNotNull())
    amount = F.coalesce(F.col("amount"), F.lit(0.0))
    flags = []
    for name, (c1, v1), (c2, v2) in INTERACTIONS:
        flags.append(F.coalesce((F.col(c1) == v1) & (F.col(c2) == v2), F.lit(False)).cast("int").alias(name))
    return dated.select(
        ORG,
        "order_id",
        *attributes,
        amount.alias("amount"),
        F.log1p(F.greatest(amount, F.lit(0.0))).alias("log_amount"),
        F.weekday(F.col("order_date")).cast("int").alias("order_dow"),
        F.month(F.col("order_date")).cast("int").alias("order_month"),
        F.hour(F.col("order_date")).cast("int").alias("order_hour"),
        *flags,
    )


def _pivot_long(long: DataFrame, dims: Sequence[str], measures: dict[str, str]) -> DataFrame:
    aggs = []
    for d in dims:
        for measure, prefix in measures.items():
            aggs.append(F.max(F.when(F.col("dimension") == d, F.col(measure))).alias(f"{prefix}_{d}"))
    return long.groupBy(ORG, "order_id").agg(*aggs)


def leakage_safe_features(orders: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """The per-order feature matrix (one row per order with a valid date).

    Numeric features: amount, log amount, calendar parts, interactions, as-of
    return rates and counts for six dimensions, prior order counts and mean
    amounts per customer and product. The categorical attributes are kept as
    text for the model's one-hot encoder, which is fitted on the training
    split only. Outcome fields and review text never enter. Columns to keep
    beside the features are ``carried`` along, which saves a join by order.
    """
    attributes = ("order_date", "category", "fulfilment_method", "shipping_service", "region", "payment_status")
    out = order_calendar_amount_features(orders, (*attributes, *carried))
    rates = historical_rate_columns(label_known_time(orders))
    prior = _pivot_long(
        prior_order_history(orders), ("customer_id", "product_id"),
        {"prior_order_count": "prior_order_count", "prior_avg_amount": "prior_avg_amount"},
    )
    keys = [ORG, "order_id"]
    out = join_null_safe(out, rates, keys, "left")
    out = join_null_safe(out, prior, keys, "left")
    numeric = [c for c in out.columns if c.startswith(("prior_order_count", "prior_avg_amount"))]
    out = out.fillna(0, subset=numeric)
    assert_no_leakage(out.drop(*carried))
    return out


def feature_columns(features: DataFrame) -> list[str]:
    """Numeric model inputs of a ``leakage_safe_features`` frame."""
    skip = {ORG, "order_id", "order_date", "category", "fulfilment_method", "shipping_service", "region", "payment_status"}
    return [c for c in features.columns if c not in skip]


def assert_no_leakage(features: DataFrame) -> None:
    """Plan-time guard: no outcome field may be a model input."""
    leaked = [c for c in feature_columns(features) if c in FORBIDDEN_FEATURE_FIELDS]
    if leaked:
        raise ValueError(f"outcome fields must not be features: {leaked}")
