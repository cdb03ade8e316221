"""Canonical order schema, field tiers and the dimensions the jobs group by."""

from __future__ import annotations

from pyspark.sql import types as T

ORG = "organization_id"

# Columns of a canonical order line, in canonical order.
ORDER_LINE_COLUMNS = (
    "organization_id",
    "merchant_id",
    "data_source_id",
    "order_id",
    "product_id",
    "customer_id",
    "order_date",
    "amount",
    "category",
    "region",
    "fulfilment_method",
    "shipping_service",
    "payment_status",
    "delivery_status",
    "review_text",
    "return_event",
    "return_date",
    "refund_event",
    "chargeback_event",
    "ingested_at",
)

ORDER_LINE_SCHEMA = T.StructType(
    [
        T.StructField("organization_id", T.StringType(), False),
        T.StructField("merchant_id", T.StringType()),
        T.StructField("data_source_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("order_date", T.TimestampType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("category", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("fulfilment_method", T.StringType()),
        T.StructField("shipping_service", T.StringType()),
        T.StructField("payment_status", T.StringType()),
        T.StructField("delivery_status", T.StringType()),
        T.StructField("review_text", T.StringType()),
        T.StructField("return_event", T.BooleanType()),
        T.StructField("return_date", T.TimestampType()),
        T.StructField("refund_event", T.BooleanType()),
        T.StructField("chargeback_event", T.BooleanType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

# Outcome fields: known only after the order, never usable as features.
OUTCOME_FIELDS = ("return_event", "refund_event", "chargeback_event")
FORBIDDEN_FEATURE_FIELDS = OUTCOME_FIELDS + ("return_date", "review_text")

# Canonical fields of an ingested export, in canonical order (16 fields).
CANONICAL_FIELDS = (
    "order_id",
    "order_date",
    "amount",
    "product_id",
    "customer_id",
    "category",
    "region",
    "fulfilment_method",
    "shipping_service",
    "payment_status",
    "delivery_status",
    "review_text",
    "return_event",
    "return_date",
    "refund_event",
    "chargeback_event",
)
REQUIRED_FIELDS = ("order_id", "order_date", "amount")

# Feature-contract tiers: (field, tier) in contract order.
FIELD_TIERS = (
    ("order_id", "required"),
    ("order_date", "required"),
    ("amount", "required"),
    ("return_event", "target"),
    ("category", "recommended"),
    ("region", "recommended"),
    ("product_id", "recommended"),
    ("fulfilment_method", "optional"),
    ("shipping_service", "optional"),
    ("payment_status", "optional"),
    ("delivery_status", "optional"),
    ("review_text", "optional"),
)

# Dimensions compared by the segment diagnosis, in tie-break order.
DIAGNOSIS_DIMENSIONS = ("fulfilment_method", "category", "region", "shipping_service")

# Grouping dimensions of the as-of historical return rates.
HISTORY_DIMENSIONS = (
    "customer_id",
    "product_id",
    "category",
    "fulfilment_method",
    "region",
    "shipping_service",
)

# Categorical order attributes that are one-hot encoded for the model.
ONE_HOT_DIMENSIONS = (
    "category",
    "fulfilment_method",
    "shipping_service",
    "region",
    "payment_status",
)

# Display labels of fulfilment values and dimensions.
SEGMENT_LABELS = {
    "platform_fulfilled": "Platform fulfilment",
    "third_party_fulfilled": "Third-party fulfilment",
    "merchant_fulfilled": "Merchant fulfilment",
}
DIMENSION_LABELS = {
    "fulfilment_method": "Fulfilment method",
    "shipping_service": "Shipping service",
    "category": "Product category",
    "region": "Region",
}
