"""Jobs for return-claim review and the tenant result store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnscope.operators import claims
from returnscope.plans.orders import stored_orders
from returnscope.schema import ORG
from returnscope.session import new_run_folder, read_stored
from returnscope.sources import tenant_store
from returnscope.sources.tables import read_table

DEFAULT_LISTING_ORG = "org_copperleaf_home"
DEFAULT_LISTING_KIND = "order_risk_result"


def reviews(spark: SparkSession, root: str) -> DataFrame:
    return claims.review_claims(read_table(spark, root, "return_claims"), read_table(spark, root, "image_scores"))


# --- registered jobs -------------------------------------------------------


def claim_reason_normalization(spark: SparkSession, root: str) -> DataFrame:
    c = read_table(spark, root, "return_claims")
    return c.select("claim_id", claims.normalize_reason(F.col("claimed_reason")).alias("normalized_reason"))


def image_evidence_signal(spark: SparkSession, root: str) -> DataFrame:
    c = read_table(spark, root, "return_claims")
    refs = F.col("image_references")
    with_images = c.filter(refs.isNotNull() & (F.size(refs) > 0))
    return claims.with_image_signal(with_images, read_table(spark, root, "image_scores")).select(
        "claim_id", "image_ref", "image_signal"
    )


def claim_evidence_signals(spark: SparkSession, root: str) -> DataFrame:
    return reviews(spark, root).select("claim_id", "supporting", "contradictory", "missing")


def claim_status(spark: SparkSession, root: str) -> DataFrame:
    return reviews(spark, root).select("claim_id", ORG, "status", "confidence", "human_review_recommended")


def claims_summary(spark: SparkSession, root: str) -> DataFrame:
    return claims.claims_summary(reviews(spark, root))


def claim_review_batch(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Review every claim once and store each review under its organization."""
    store = store or new_run_folder(spark, "result_store")
    out = reviews(spark, root).select(
        "claim_id", ORG, "order_id", F.col("claimed_reason").alias("raw_reason"), "normalized_reason", "status",
        "confidence", "supporting", "contradictory", "missing", "human_review_recommended", "image_signal",
    )
    tenant_store.store_records(tenant_store.as_records(out, "claim_review", F.col("claim_id")), store)
    return tenant_store.read_records(spark, store).filter(F.col("kind") == "claim_review").select(
        F.from_json("value", out.schema).alias("r")
    ).select("r.*")


def claim_customer_return_history(spark: SparkSession, root: str) -> DataFrame:
    return claims.claim_customer_return_history(read_table(spark, root, "return_claims"), stored_orders(spark, root))


def tenant_store_state(spark: SparkSession, root: str) -> DataFrame:
    return tenant_store.apply_write_log(read_table(spark, root, "tenant_writes"))


def tenant_store_upsert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply the write log; write the store by organization and quarantine
    the rejected writes."""
    out = out or new_run_folder(spark, "tenant_store")
    writes = read_table(spark, root, "tenant_writes")
    tenant_store.write_store(tenant_store.apply_write_log(writes), f"{out}/store")
    tenant_store.rejected_writes(writes).write.mode("overwrite").parquet(f"{out}/quarantine")
    store = read_stored(spark, f"{out}/store")
    return store.select(*tenant_store.STORE_COLUMNS)


def tenant_record_listing(spark: SparkSession, root: str, organization_id: str = DEFAULT_LISTING_ORG, kind: str = DEFAULT_LISTING_KIND) -> DataFrame:
    return tenant_store.list_records(tenant_store_state(spark, root), organization_id, kind)


def tenant_ownership_check(spark: SparkSession, root: str) -> DataFrame:
    return tenant_store.ownership_violations(tenant_store_state(spark, root), read_table(spark, root, "data_sources"))
