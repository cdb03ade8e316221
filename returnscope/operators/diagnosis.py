"""Segment diagnosis: which order segments concentrate returns.

For each dimension value the return rate of its orders is compared with all
other orders of the organization (rows with a NULL value included), with a
Wilson interval and the relative risk. One group-by over the unpivoted
dimensions does all segments of all organizations at once; their sum over a
dimension is the organization total, and the baseline is that total minus the
segment, so the orders are read once and no segment is compared row by row. Findings describe association, never cause.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from returnscope.functions.stats import relative_risk, two_proportion_z, wilson_interval
from returnscope.operators.windows import top_k_per_group
from returnscope.schema import DIAGNOSIS_DIMENSIONS, DIMENSION_LABELS, ORG, SEGMENT_LABELS

MIN_SEGMENT_SIZE = 30
PRACTICAL_RELATIVE_RISK = 1.3
Z_95 = 1.96
MIN_BEFORE_AFTER_SIDE = 20
SIGNIFICANCE = 0.05
MIN_BEFORE_SEGMENT = 20

# Recommendation text per dimension; {s} is the segment's display label.
RECOMMENDATIONS = {
    "fulfilment_method": "Review fulfilment performance for the '{s}' segment (e.g. packaging, listing accuracy, or handling quality).",
    "shipping_service": "Investigate delivery performance for the '{s}' shipping service (e.g. transit damage or delivery delays).",
    "category": "Review product quality, sizing/listing accuracy, or return drivers for the '{s}' category.",
    "region": "Investigate regional delivery or courier performance for the '{s}' region.",
}
DEFAULT_RECOMMENDATION = "Review operations for the '{s}' segment ({d}) to understand what drives its returns."


def _dimension_values(dims: Sequence[str]) -> F.Column:
    return F.explode(
        F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("segment")) for d in dims])
    )


def segment_diagnosis(
    rows: DataFrame,
    dims: Sequence[str] = DIAGNOSIS_DIMENSIONS,
    keys: Sequence[str] = (ORG,),
    label: str = "return_event",
    min_segment_size: int = MIN_SEGMENT_SIZE,
    z: float = Z_95,
    practical_rr: float = PRACTICAL_RELATIVE_RISK,
) -> DataFrame:
    """One row per key, dimension and segment value with at least
    ``min_segment_size`` rows and a non-empty baseline."""
    keys = list(keys)
    labelled = rows.filter(F.col(label).isNotNull())
    y = F.col(label).cast("int")
    segs = (
        labelled.select(*keys, y.alias("__y"), _dimension_values(dims).alias("d"))
        .select(*keys, "__y", "d.dimension", "d.segment")
        .groupBy(*keys, "dimension", "segment")
        .agg(F.count(F.lit(1)).cast("bigint").alias("segment_n"), F.sum("__y").cast("bigint").alias("segment_returns"))
    )
    # One row per segment value by now; the NULL segment counts towards the total.
    whole = Window.partitionBy(*keys, "dimension")
    joined = segs.withColumns({"__n_total": F.sum("segment_n").over(whole), "__r_total": F.sum("segment_returns").over(whole)})
    joined = joined.filter(F.col("segment").isNotNull()).withColumn("baseline_n", (F.col("__n_total") - F.col("segment_n")).cast("bigint"))
    joined = joined.filter((F.col("segment_n") >= min_segment_size) & (F.col("baseline_n") > 0))
    seg_rate = F.col("segment_returns") / F.col("segment_n")
    base_rate = (F.col("__r_total") - F.col("segment_returns")) / F.col("baseline_n")
    out = joined.select(
        *keys, "dimension", "segment", "segment_n", "segment_returns",
        seg_rate.cast("double").alias("segment_return_rate"),
        "baseline_n",
        base_rate.cast("double").alias("baseline_return_rate"),
    )
    low, high = wilson_interval(F.col("segment_return_rate"), F.col("segment_n"), z)
    out = out.withColumn("ci_low", low).withColumn("ci_high", high)
    out = out.withColumn("relative_risk", relative_risk("segment_return_rate", "baseline_return_rate"))
    return out.withColumn("statistically_supported", F.col("ci_low") > F.col("baseline_return_rate")).withColumn(
        "practically_significant", F.col("relative_risk") >= practical_rr
    )


def _dimension_order(dims: Sequence[str] = DIAGNOSIS_DIMENSIONS) -> F.Column:
    expr = F.lit(len(dims))
    for i, d in reversed(list(enumerate(dims))):
        expr = F.when(F.col("dimension") == d, F.lit(i)).otherwise(expr)
    return expr


def top_finding(diagnosis: DataFrame, keys: Sequence[str] = (ORG,)) -> DataFrame:
    """The strongest supported and practically significant finding per key:
    largest relative risk, then dimension order, then smaller segment."""
    candidates = diagnosis.filter(F.col("statistically_supported") & F.col("practically_significant")).withColumn(
        "__dim_order", _dimension_order()
    )
    best = top_k_per_group(
        candidates, keys,
        [F.col("relative_risk").desc(), F.col("__dim_order").asc(), F.col("segment").asc()],
        1, salt_from=["dimension", "segment"], rank_name="__rank",
    )
    return best.select(
        *keys, "dimension", "segment", "relative_risk", "segment_return_rate", "baseline_return_rate", "segment_n"
    )


def top_findings_per_dimension(diagnosis: DataFrame, k: int = 5) -> DataFrame:
    """First ``k`` findings per organization and dimension (supported, then
    practical, then relative risk, then segment)."""
    ranked = top_k_per_group(
        diagnosis, [ORG, "dimension"],
        [
            F.col("statistically_supported").desc(),
            F.col("practically_significant").desc(),
            F.col("relative_risk").desc(),
            F.col("segment").asc(),
        ],
        k, salt_from=["segment"],
    )
    return ranked.select(
        ORG, "dimension", F.col("rank").cast("int").alias("rank"), "segment", "relative_risk",
        "statistically_supported", "practically_significant",
    )


def segment_label(value: F.Column) -> F.Column:
    """Display label of a segment value (fulfilment values are spelled out)."""
    expr = value
    for raw, label in reversed(list(SEGMENT_LABELS.items())):
        expr = F.when(value == raw, F.lit(label)).otherwise(expr)
    return expr


def dimension_label(dimension: F.Column) -> F.Column:
    expr = dimension
    for raw, label in reversed(list(DIMENSION_LABELS.items())):
        expr = F.when(dimension == raw, F.lit(label)).otherwise(expr)
    return expr


def finding_recommendations(findings: DataFrame) -> DataFrame:
    """Display labels, a dimension-specific recommendation and a plain
    summary sentence (association, not cause) for each top finding."""
    seg = segment_label(F.col("segment"))
    rec = F.format_string(DEFAULT_RECOMMENDATION.replace("{s}", "%1$s").replace("{d}", "%2$s"), seg, F.col("dimension"))
    for dim, text in reversed(list(RECOMMENDATIONS.items())):
        rec = F.when(F.col("dimension") == dim, F.format_string(text.replace("{s}", "%s"), seg)).otherwise(rec)
    ratio = F.when(F.col("relative_risk") == float("inf"), F.lit("infinitely many")).otherwise(
        F.format_number(F.col("relative_risk"), 2)
    )
    summary = F.format_string(
        "Orders in the %s segment '%s' were returned at %s%% compared with %s%% for all other orders, "
        "%s times the baseline rate. This is an association observed in the data, not a proven cause.",
        F.lower(dimension_label(F.col("dimension"))),
        seg,
        F.format_number(F.col("segment_return_rate") * 100, 1),
        F.format_number(F.col("baseline_return_rate") * 100, 1),
        ratio,
    )
    return findings.select(
        ORG,
        dimension_label(F.col("dimension")).alias("dimension_label"),
        seg.alias("segment_label"),
        rec.alias("recommendation"),
        summary.alias("summary"),
    )


def segment_before_counts(rows: DataFrame, finding: DataFrame, min_n: int = MIN_BEFORE_SEGMENT) -> DataFrame:
    """Size and returns of each organization's top-finding segment in ``rows``."""
    long = rows.select(ORG, F.col("return_event"), _dimension_values(DIAGNOSIS_DIMENSIONS).alias("d")).select(
        ORG, "return_event", "d.dimension", "d.segment"
    )
    target = finding.select(ORG, "dimension", "segment")
    counts = long.join(target, [ORG, "dimension", "segment"], "inner").groupBy(ORG, "dimension", "segment").agg(
        F.count(F.lit(1)).cast("bigint").alias("seg_n"),
        F.count_if(F.col("return_event")).cast("bigint").alias("seg_returns"),
    )
    return counts.filter(F.col("seg_n") >= min_n).withColumn("before_rate", F.col("seg_returns") / F.col("seg_n"))


def before_after_verification(
    rows: DataFrame,
    interventions: DataFrame,
    min_side: int = MIN_BEFORE_AFTER_SIDE,
    alpha: float = SIGNIFICANCE,
) -> DataFrame:
    """Return rate of each intervention's segment before vs after its start.

    ``rows`` are labelled orders; an intervention names any of their columns and
    a value. Each order has one row for every column that an intervention names, and
    meets only the interventions of its organization, column and value.
    """
    iv = interventions.select("intervention_id", ORG, "dimension", "segment_value", "started_at")
    named = iv.select("dimension").distinct().where(F.col("dimension").isin(rows.columns)).collect()
    columns = sorted(r["dimension"] for r in named)  # as many as an order has columns, at most
    pairs = [F.struct(F.lit(c).alias("dimension"), F.col(c).cast("string").alias("segment_value")) for c in columns]
    pairs = pairs or [F.struct(F.lit("").alias("dimension"), F.lit(None).cast("string").alias("segment_value"))]
    orders = rows.filter(F.col("return_event").isNotNull()).select(
        ORG, "order_date", F.col("return_event").cast("int").alias("__y"), F.inline(F.array(*pairs))
    )
    matched = orders.join(iv, [ORG, "dimension", "segment_value"])
    before = F.col("order_date") < F.col("started_at")
    after = F.col("order_date") >= F.col("started_at")
    counts = matched.groupBy("intervention_id").agg(
        F.count_if(before).cast("bigint").alias("before_n"),
        F.sum(F.when(before, F.col("__y")).otherwise(0)).cast("bigint").alias("before_returns"),
        F.count_if(after).cast("bigint").alias("after_n"),
        F.sum(F.when(after, F.col("__y")).otherwise(0)).cast("bigint").alias("after_returns"),
    )
    out = iv.select("intervention_id").join(counts, "intervention_id", "left").select(
        "intervention_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("before_n", "before_returns", "after_n", "after_returns")],
    )
    before_rate = F.try_divide(F.col("before_returns").cast("double"), F.col("before_n").cast("double"))
    after_rate = F.try_divide(F.col("after_returns").cast("double"), F.col("after_n").cast("double"))
    out = out.withColumn("before_rate", before_rate).withColumn("after_rate", after_rate)
    out = out.withColumn("absolute_change", F.col("after_rate") - F.col("before_rate"))
    out = out.withColumn(
        "relative_change",
        F.when((F.col("before_rate") == 0) | F.col("before_rate").isNull(), F.lit(None).cast("double")).otherwise(
            F.col("absolute_change") / F.col("before_rate")
        ),
    )
    z, p = two_proportion_z("before_returns", "before_n", "after_returns", "after_n")
    out = out.withColumn("z_stat", z).withColumn("p_value", p)
    improved = (
        F.when((F.col("before_n") < min_side) | (F.col("after_n") < min_side), F.lit(None).cast("boolean"))
        .when(F.col("p_value").isNull() | (F.col("p_value") >= alpha), F.lit(None).cast("boolean"))
        .when(F.col("after_rate") < F.col("before_rate"), F.lit(True))
        .when(F.col("after_rate") > F.col("before_rate"), F.lit(False))
    )
    return out.withColumn("improved", improved)


def scenario_detection(rows: DataFrame, min_segment_size: int = 15, target: str = "target_segment") -> DataFrame:
    """Run the diagnosis rule on every scenario at once and compare the
    target segment's verdict with the planted truth."""
    scenarios = rows.groupBy("scenario_id").agg(
        F.max("family").alias("family"), F.max("planted_effect").alias("planted_effect")
    )
    diag = segment_diagnosis(rows, dims=("segment",), keys=("scenario_id",), min_segment_size=min_segment_size)
    hit = diag.filter(F.col("segment") == target).select(
        "scenario_id", (F.col("statistically_supported") & F.col("practically_significant")).alias("__detected")
    )
    out = scenarios.join(hit, "scenario_id", "left").withColumn("detected", F.coalesce("__detected", F.lit(False)))
    return out.select(
        "scenario_id", "family", "planted_effect", "detected", (F.col("detected") == F.col("planted_effect")).alias("correct")
    )


__all__ = [
    "segment_diagnosis",
    "top_finding",
    "top_findings_per_dimension",
    "finding_recommendations",
    "segment_before_counts",
    "before_after_verification",
    "scenario_detection",
    "two_proportion_z",
]
