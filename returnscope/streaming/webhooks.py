"""Signed payment-event deliveries: tenant resolution, signature check and an
idempotent event log, as a batch plan and as a Structured Streaming job.

* The tenant comes only from the endpoint a delivery was posted to (a join
  to the data-source table); nothing in the body decides it.
* HMAC-SHA256 is computed with built-ins: the key pads are derived per
  source (64-byte key block XOR 0x36 / 0x5c via hex arithmetic), then
  ``sha2(opad || unhex(sha2(ipad || body)))``. Secrets and pads are dropped
  right after, so they never reach an output.
* Each (organization, event id) is processed once; later valid deliveries
  are duplicates; invalid signatures are logged as rejected and never mark
  an id as seen; a missing id is never a duplicate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from returnscope.schema import ORG
from returnscope.sources import change_log
from returnscope.sources.tables import as_instants

WEBHOOK_KIND = "payment_webhook"
HMAC_BLOCK_BYTES = 64
IPAD = 0x36
OPAD = 0x5C

LOG_COLUMNS = ("delivery_id", "organization_id", "event_id", "event_type", "occurred_at", "received_at", "status", "payload_keys")
LOG_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("organization_id", T.StringType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("occurred_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("payload_keys", T.ArrayType(T.StringType())),
    ]
)


def _xor_pad_hex(key_block_hex: F.Column, pad: int) -> F.Column:
    """Hex of (64-byte key block XOR pad byte), built from the key's hex text."""
    return F.array_join(
        F.transform(
            F.sequence(F.lit(0), F.lit(HMAC_BLOCK_BYTES - 1)),
            lambda i: F.lpad(
                F.hex(F.conv(F.substring(key_block_hex, 1, 2 * HMAC_BLOCK_BYTES).substr(i * 2 + 1, F.lit(2)), 16, 10).cast("int").bitwiseXOR(F.lit(pad))),
                2,
                "0",
            ),
        ),
        "",
    )


def endpoint_keys(sources: DataFrame) -> DataFrame:
    """Webhook endpoints with their organization and HMAC key pads.

    Only sources of kind payment_webhook resolve; has_secret tells whether a
    non-empty secret exists. The secret itself is not returned.
    """
    s = sources.filter(F.col("kind") == WEBHOOK_KIND)
    secret = F.col("webhook_secret")
    key = F.encode(secret, "UTF-8")
    key_hex = F.when(F.octet_length(key) > HMAC_BLOCK_BYTES, F.upper(F.sha2(key, 256))).otherwise(F.hex(key))
    block = F.rpad(key_hex, 2 * HMAC_BLOCK_BYTES, "0")
    has_secret = secret.isNotNull() & (secret != "")
    return s.select(
        "data_source_id",
        ORG,
        has_secret.alias("has_secret"),
        F.when(has_secret, F.unhex(_xor_pad_hex(block, IPAD))).alias("__ipad"),
        F.when(has_secret, F.unhex(_xor_pad_hex(block, OPAD))).alias("__opad"),
    )


def hmac_sha256_hex(ipad: F.Column, opad: F.Column, body: F.Column) -> F.Column:
    inner = F.sha2(F.concat(ipad, F.encode(body, "UTF-8")), 256)
    return F.sha2(F.concat(opad, F.unhex(inner)), 256)


def resolve_and_verify(deliveries: DataFrame, sources: DataFrame) -> DataFrame:
    """Deliveries with organization_id, resolved, has_secret, signature_valid."""
    keys = endpoint_keys(sources)
    joined = deliveries.join(keys, "data_source_id", "left")
    sig = F.col("signature")
    valid = (
        F.col(ORG).isNotNull()
        & F.coalesce(F.col("has_secret"), F.lit(False))
        & sig.isNotNull()
        & (sig != "")
        & (sig == hmac_sha256_hex(F.col("__ipad"), F.col("__opad"), F.col("body")))
    )
    return joined.withColumn("resolved", F.col(ORG).isNotNull()).withColumn(
        "has_secret", F.coalesce(F.col("has_secret"), F.lit(False))
    ).withColumn("signature_valid", F.coalesce(valid, F.lit(False))).drop("__ipad", "__opad")


def parse_body(checked: DataFrame) -> DataFrame:
    """Add body fields: parseable, event_id, event_type, occurred_at, payload_keys."""
    v = F.try_parse_json(F.col("body"))
    parseable = v.isNotNull() & (F.schema_of_variant(v).startswith("OBJECT"))
    created = F.try_variant_get(v, "$.created_at", "bigint")
    return checked.withColumn("__v", v).select(
        "*",
        parseable.alias("parseable"),
        F.when(parseable, F.try_variant_get(F.col("__v"), "$.id", "string")).alias("event_id"),
        F.coalesce(F.when(parseable, F.try_variant_get(F.col("__v"), "$.event", "string")), F.lit("unknown")).alias("event_type"),
        F.when(parseable, F.timestamp_seconds(created)).alias("occurred_at"),
        F.when(parseable, F.json_object_keys(F.col("body"))).alias("payload_keys"),
        F.when(parseable, F.try_variant_get(F.col("__v"), "$.payload.refund.entity.payment_id", "string")).alias("__refund_pid"),
        F.when(parseable, F.try_variant_get(F.col("__v"), "$.payload.payment.entity.id", "string")).alias("__payment_pid"),
    ).drop("__v")


def classify(parsed: DataFrame) -> DataFrame:
    """Add ``quarantine_reason``: NULL for deliveries that are logged."""
    reason = (
        F.when(~F.col("resolved"), F.lit("unknown_source"))
        .when(~F.col("has_secret"), F.lit("no_secret"))
        .when(F.col("signature_valid") & ~F.col("parseable"), F.lit("bad_body"))
    )
    return parsed.withColumn("quarantine_reason", reason)


def prepared_deliveries(deliveries: DataFrame, sources: DataFrame) -> DataFrame:
    return classify(parse_body(resolve_and_verify(deliveries, sources)))


def event_log(deliveries: DataFrame, sources: DataFrame) -> DataFrame:
    """Batch form of the idempotent event log (deliveries in delivery_id order).

    The first valid delivery of each (organization, event id) is processed
    and later ones are duplicates: a row_number per id, whose groups hold
    only the retries of one event.
    """
    prepared = prepared_deliveries(deliveries, sources).filter(F.col("quarantine_reason").isNull())
    valid = F.col("signature_valid")
    keyed = valid & F.col("event_id").isNotNull()
    w = Window.partitionBy(ORG, "event_id").orderBy("delivery_id")
    accepted = prepared.filter(keyed).withColumn(
        "status", F.when(F.row_number().over(w) == 1, F.lit("processed")).otherwise(F.lit("duplicate"))
    )
    others = prepared.filter(~keyed).withColumn("status", F.when(~valid, F.lit("rejected")).otherwise(F.lit("processed")))
    out = accepted.unionByName(others)
    return out.select(*LOG_COLUMNS, "__refund_pid", "__payment_pid")


def quarantine(deliveries: DataFrame, sources: DataFrame) -> DataFrame:
    prepared = prepared_deliveries(deliveries, sources)
    return prepared.filter(F.col("quarantine_reason").isNotNull()).select(
        "delivery_id", F.col("quarantine_reason").alias("reason")
    )


def refund_events_to_flags(log: DataFrame) -> DataFrame:
    """Refunded payment ids from processed refund events, per organization."""
    pid = F.coalesce(F.nullif(F.col("__refund_pid"), F.lit("")), F.col("__payment_pid"))
    processed = log.filter((F.col("status") == "processed") & (F.col("event_type") == "refund.processed"))
    return processed.select(ORG, pid.alias("payment_id")).filter(
        F.col("payment_id").isNotNull() & (F.col("payment_id") != "")
    ).distinct()


# --- Structured Streaming ----------------------------------------------------


def log_new_deliveries(deliveries: DataFrame, sources: DataFrame, out: str, batch: str, remember: str | None = None) -> None:
    """Add one batch of deliveries to the log and the quarantine.

    What was processed before is read from the log itself, only its id columns. With ``remember``, an
    interval such as ``30 days``, only ids received within it before the batch count, so that Spark skips older files.
    A batch that is already in the log is not logged again.
    """
    log = event_log(deliveries, sources).select(*LOG_COLUMNS)
    earlier = change_log.read_batches(deliveries.sparkSession, f"{out}/event_log")
    if earlier is not None:
        done = earlier.where("status = 'processed' and event_id is not null")
        if remember:
            first = deliveries.agg(F.min("received_at") - F.expr(f"interval {remember}")).first()[0]
            done = done.where(F.col("received_at") >= F.lit(first))
        done = done.select(F.col(ORG).alias("__org"), F.col("event_id").alias("__id")).distinct().withColumn("__seen", F.lit(True))
        log = log.join(done, (F.col(ORG) == F.col("__org")) & (F.col("event_id") == F.col("__id")), "left")
        repeated = F.col("__seen") & (F.col("status") == "processed")
        log = log.withColumn("status", F.when(repeated, F.lit("duplicate")).otherwise(F.col("status"))).select(*LOG_COLUMNS)
    change_log.add_batch(log, f"{out}/event_log", batch, [ORG])
    change_log.add_batch(quarantine(deliveries, sources), f"{out}/quarantine", batch)


def run_webhook_ingest(
    spark: SparkSession, landing: str, sources: DataFrame, out: str, *, files_per_trigger: int | None = None, remember: str | None = None
) -> None:
    """Stream a landed table of deliveries, one file or a folder of files, to the event log (partitioned by
    organization) and the quarantine; returns when every landed file is processed.

    A restart goes on where the last run stopped. Ids are kept in the log, not in memory, for ever unless
    ``remember`` names an interval.
    """
    landing = landing.rstrip("/")
    schema = spark.read.parquet(landing).schema
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # As a pattern, since a stream takes a single file only that way.
    stream = as_instants(reader.parquet(f"{landing[:-1]}[{landing[-1]}]"))
    writer = stream.writeStream.foreachBatch(lambda batch, number: log_new_deliveries(batch, sources, out, str(number), remember))
    writer.option("checkpointLocation", f"{out}/loaded").trigger(availableNow=True).start().awaitTermination()


def logged_events(spark: SparkSession, out: str) -> DataFrame:
    """The event log written so far."""
    log = change_log.read_batches(spark, f"{out}/event_log")
    return spark.createDataFrame([], LOG_SCHEMA) if log is None else log.select(*LOG_COLUMNS)
