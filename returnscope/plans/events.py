"""Webhook jobs: tenant resolution, signature check and the streaming
idempotent event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnscope.schema import ORG
from returnscope.session import new_run_folder
from returnscope.sources.tables import read_table
from returnscope.streaming import webhooks

DEFAULT_LOG_ORG = "org_nimbus_audio"


def checked_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return webhooks.resolve_and_verify(read_table(spark, root, "webhook_deliveries"), read_table(spark, root, "data_sources"))


def resolve_event_tenant(spark: SparkSession, root: str) -> DataFrame:
    return checked_deliveries(spark, root).select("delivery_id", ORG, "resolved")


def event_signature_check(spark: SparkSession, root: str) -> DataFrame:
    return checked_deliveries(spark, root).select("delivery_id", "has_secret", "signature_valid")


def webhook_event_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream the landed deliveries of ``root`` into the event log and the
    quarantine (checkpointed), and return the log as written."""
    out = out or new_run_folder(spark, "webhook_events")
    webhooks.run_webhook_ingest(spark, f"{root}/webhook_deliveries.parquet", read_table(spark, root, "data_sources"), out)
    return webhooks.logged_events(spark, out)


def idempotent_event_log(spark: SparkSession, root: str) -> DataFrame:
    return webhook_event_ingest(spark, root)


def org_event_log(spark: SparkSession, root: str, organization_id: str = DEFAULT_LOG_ORG) -> DataFrame:
    log = webhooks.event_log(read_table(spark, root, "webhook_deliveries"), read_table(spark, root, "data_sources"))
    return log.filter(F.col(ORG) == organization_id).select("delivery_id", "event_id", "event_type", "status", "received_at")
