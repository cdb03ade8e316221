"""Return-claim evidence: reason normalization, image grading, evidence
signals and a review status. Statuses ask for human review; they are never
a fraud verdict.

Every claim is one row; all rules are column expressions, and the only
shuffles are the joins to image scores and, for return history, to orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnscope.functions.columns import nonnull_array
from returnscope.operators.windows import running_totals
from returnscope.schema import ORG

# Reason categories and their synonyms, in matching order: the first category
# with a synonym occurring in the lower-cased, trimmed reason wins.
REASON_SYNONYMS = (
    ("DAMAGED", ("damaged", "broken", "defective", "arrived damaged", "product fault", "not working", "faulty")),
    ("WRONG_ITEM", ("wrong item", "wrong product", "incorrect item", "mismatched item")),
    ("SIZE_FIT", ("wrong size", "doesn't fit", "size issue", "too small", "too large")),
    ("NOT_AS_DESCRIBED", ("not as described", "different from listing", "misleading listing")),
    ("CHANGED_MIND", ("changed my mind", "no longer needed", "ordered by mistake")),
    ("LATE_DELIVERY", ("arrived late", "late delivery", "delayed")),
)

# Delivery statuses that contradict a claim about the received product.
UNDELIVERED_STATUSES = ("undelivered", "lost", "returned_to_sender")
PRODUCT_REASONS = ("DAMAGED", "WRONG_ITEM", "SIZE_FIT")
ELEVATED_PRIOR_RETURNS = 3

# Image analyser cut-offs.
MIN_IMAGE_CONFIDENCE = 0.3
SUSPICIOUS_MANIPULATION = 0.7
SUSPICIOUS_DUPLICATE = 0.7
SUSPICIOUS_AUTHENTICITY = 0.3

# Surrounding whitespace, Unicode-aware.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def normalized_text(c: F.Column) -> F.Column:
    return F.lower(F.regexp_replace(c, _EDGE_SPACE, ""))


def normalize_reason(reason: F.Column) -> F.Column:
    """First reason category with a synonym inside the text, else NULL."""
    text = normalized_text(reason)
    expr = F.lit(None).cast("string")
    for category, synonyms in reversed(REASON_SYNONYMS):
        hit = None
        for s in synonyms:
            c = F.instr(text, s) > 0
            hit = c if hit is None else hit | c
        expr = F.when(hit, F.lit(category)).otherwise(expr)
    return F.when(reason.isNull() | (reason == ""), F.lit(None).cast("string")).otherwise(expr)


def image_signal(scores_prefix: str = "") -> F.Column:
    conf = F.col(f"{scores_prefix}confidence")
    return (
        F.when(conf.isNull(), F.lit(None).cast("string"))
        .when(conf < MIN_IMAGE_CONFIDENCE, F.lit("INCONCLUSIVE"))
        .when(
            (F.col(f"{scores_prefix}manipulation_score") >= SUSPICIOUS_MANIPULATION)
            | (F.col(f"{scores_prefix}duplicate_score") >= SUSPICIOUS_DUPLICATE)
            | (F.col(f"{scores_prefix}authenticity_score") <= SUSPICIOUS_AUTHENTICITY),
            F.lit("SUSPICIOUS"),
        )
        .otherwise(F.lit("NORMAL"))
    )


def with_image_signal(claims: DataFrame, image_scores: DataFrame) -> DataFrame:
    """Add ``image_ref`` (first reference) and ``image_signal`` from its scores."""
    refs = F.col("image_references")
    has_images = refs.isNotNull() & (F.size(refs) > 0)
    c = claims.withColumn("image_ref", F.when(has_images, F.element_at(refs, 1)))
    s = image_scores.select(
        F.col("image_ref").alias("__img"),
        *[F.col(x).alias(f"__s_{x}") for x in ("confidence", "manipulation_score", "duplicate_score", "authenticity_score")],
    )
    joined = c.join(s, F.col("image_ref") == F.col("__img"), "left")
    return joined.withColumn("image_signal", image_signal("__s_")).drop(
        "__img", *[f"__s_{x}" for x in ("confidence", "manipulation_score", "duplicate_score", "authenticity_score")]
    )


def evidence_signals(claims: DataFrame) -> DataFrame:
    """Add ``normalized_reason`` and the ordered supporting, contradictory and
    missing signal arrays (needs ``image_signal``)."""
    c = claims.withColumn("normalized_reason", normalize_reason(F.col("claimed_reason")))
    reason = F.col("normalized_reason")
    timeline_ok = F.col("order_date").isNotNull() & F.col("claim_timestamp").isNotNull()
    status = F.col("delivery_status")
    delivery_unknown = status.isNull() | (status == "")
    conflict = ~delivery_unknown & normalized_text(status).isin(*UNDELIVERED_STATUSES) & F.coalesce(reason.isin(*PRODUCT_REASONS), F.lit(False))
    prior = F.col("customer_prior_return_count")
    refs = F.col("image_references")
    has_images = refs.isNotNull() & (F.size(refs) > 0)
    img = F.col("image_signal")
    supporting = nonnull_array(
        F.when(timeline_ok, F.lit("TIMELINE_OK")),
        F.when(~delivery_unknown & ~conflict, F.lit("DELIVERY_OK")),
        F.when(prior.isNotNull() & (prior < ELEVATED_PRIOR_RETURNS), F.lit("HISTORY_OK")),
        F.when(img == "NORMAL", F.lit("IMAGE_NORMAL")),
    )
    contradictory = nonnull_array(
        F.when(conflict, F.lit("DELIVERY_CONFLICT")),
        F.when(prior >= ELEVATED_PRIOR_RETURNS, F.lit("HISTORY_ELEVATED")),
        F.when(img == "SUSPICIOUS", F.lit("IMAGE_SUSPICIOUS")),
    )
    missing = nonnull_array(
        F.when(reason.isNull(), F.lit("REASON_UNNORMALIZED")),
        F.when(~timeline_ok, F.lit("TIMELINE_UNVERIFIED")),
        F.when(delivery_unknown, F.lit("DELIVERY_UNKNOWN")),
        F.when(prior.isNull(), F.lit("HISTORY_UNKNOWN")),
        F.when(img == "INCONCLUSIVE", F.lit("IMAGE_INCONCLUSIVE"))
        .when(img.isNull() & has_images, F.lit("IMAGES_NOT_ANALYSED"))
        .when(~has_images, F.lit("NO_IMAGES")),
    )
    return c.withColumn("supporting", supporting).withColumn("contradictory", contradictory).withColumn("missing", missing)


def claim_status(signals: DataFrame) -> DataFrame:
    """Add ``status``, ``confidence`` and ``human_review_recommended``."""
    blocking = F.size(F.filter(F.col("missing"), lambda m: m != "NO_IMAGES"))
    n_contra = F.size(F.col("contradictory"))
    status = (
        F.when(n_contra >= 2, F.lit("SUSPICIOUS"))
        .when(n_contra == 1, F.lit("NEEDS_REVIEW"))
        .when(blocking >= 3, F.lit("INDETERMINATE"))
        .when((F.size(F.col("supporting")) > 0) & (blocking == 0), F.lit("SUPPORTED"))
        .otherwise(F.lit("NEEDS_REVIEW"))
    )
    confidence = (
        F.when(n_contra >= 2, F.lit("high"))
        .when(n_contra == 1, F.lit("medium"))
        .when(blocking >= 3, F.lit("low"))
        .when((F.size(F.col("supporting")) > 0) & (blocking == 0), F.lit("medium"))
        .otherwise(F.lit("low"))
    )
    out = signals.withColumn("status", status).withColumn("confidence", confidence)
    return out.withColumn("human_review_recommended", F.col("status") != "SUPPORTED")


def review_claims(claims: DataFrame, image_scores: DataFrame) -> DataFrame:
    """Every claim once, with reason, image signal, evidence and status."""
    return claim_status(evidence_signals(with_image_signal(claims, image_scores)))


def claims_summary(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy(ORG).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_claims"),
        F.count_if(F.col("status") != "SUPPORTED").cast("bigint").alias("n_needs_review"),
    )


def claim_customer_return_history(claims: DataFrame, orders: DataFrame) -> DataFrame:
    """Earlier returns of each claim's customer at the claim time.

    The customer comes from the claim's order; returns are that
    organization's orders of the customer with a return dated strictly
    before the claim. An as-of running count per customer, bucketed by day.
    """
    order_customer = orders.select(
        F.col(ORG).alias("__org"), F.col("order_id").alias("__oid"), F.col("customer_id").alias("customer_id")
    )
    c = claims.select("claim_id", ORG, "order_id", "claim_timestamp").join(
        order_customer, (F.col(ORG) == F.col("__org")) & (F.col("order_id") == F.col("__oid")), "left"
    ).select("claim_id", ORG, "claim_timestamp", "customer_id", F.col("__oid").isNotNull().alias("__found"))
    queries = c.filter(F.col("customer_id").isNotNull() & F.col("claim_timestamp").isNotNull()).select(
        ORG, "customer_id", F.col("claim_timestamp").alias("ts"), F.lit(0).alias("k"), F.lit(0).cast("bigint").alias("r"), "claim_id"
    )
    returns = orders.filter(F.col("return_event") & F.col("return_date").isNotNull() & F.col("customer_id").isNotNull()).select(
        ORG, "customer_id", F.col("return_date").alias("ts"), F.lit(1).alias("k"), F.lit(1).cast("bigint").alias("r"),
        F.lit(None).cast("string").alias("claim_id"),
    )
    events = queries.unionByName(returns).withColumn("__day", F.date_trunc("day", F.col("ts").cast("timestamp")))
    counted = running_totals(events, [ORG, "customer_id"], "__day", [F.col("ts"), F.col("k")], ["r"], inclusive=True).filter(
        F.col("k") == 0
    ).select("claim_id", F.col("cum_r").alias("__prior"))
    out = c.join(counted, "claim_id", "left")
    return out.select(
        "claim_id",
        "customer_id",
        F.when(F.col("customer_id").isNotNull() & F.col("claim_timestamp").isNotNull(), F.col("__prior")).cast("bigint").alias("prior_returns"),
    )
