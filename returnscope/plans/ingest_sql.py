"""SQL statements (DuckDB dialect) for the ingest and webhook jobs."""

REFUNDED_PAYMENT_IDS_SQL = """
SELECT DISTINCT s.organization_id, it.payment_id
FROM (SELECT data_source_id, unnest(items) AS it FROM gateway_pages WHERE entity = 'refund') p
LEFT JOIN data_sources s USING (data_source_id)
WHERE it.payment_id IS NOT NULL AND it.payment_id <> ''
"""

INGEST_PAYMENT_PAGES_SQL = f"""
WITH r AS ({REFUNDED_PAYMENT_IDS_SQL}),
p AS (
  SELECT s.organization_id, it.id AS order_id, make_timestamp(it.created_at * 1000000) AS order_date,
    it.amount / 100.0 AS amount, it.notes.category AS category, it.notes.region AS region
  FROM (SELECT data_source_id, unnest(items) AS it FROM gateway_pages WHERE entity = 'payment') x
  LEFT JOIN data_sources s USING (data_source_id)
)
SELECT p.*, NULL::BOOLEAN AS return_event,
  EXISTS (SELECT 1 FROM r WHERE r.organization_id = p.organization_id AND r.payment_id = p.order_id) AS refund_event
FROM p
"""

INGEST_MARKETPLACE_EXPORTS_SQL = """
SELECT s.organization_id, m.order_id, try_strptime(m.date, '%m-%d-%y') AS order_date, m.amount, m.category,
  m.fulfilment AS fulfilment_method, m.ship_service_level AS shipping_service, m.ship_state AS region, m.sku AS product_id,
  CASE WHEN lower(trim(m.status)) IN ('returned to seller', 'shipped - returned to seller', 'shipped - rejected by buyer',
                                      'shipped - returning to seller') THEN true
       WHEN lower(trim(m.status)) IN ('shipped - delivered to buyer', 'shipped', 'delivered') THEN false END AS return_event
FROM marketplace_orders m LEFT JOIN data_sources s USING (data_source_id)
"""

INCREMENTAL_ORDER_SYNC_SQL = "SELECT * FROM order_lines WHERE order_date > TIMESTAMP '2026-01-01 00:00:00'"

RESOLVE_EVENT_TENANT_SQL = """
SELECT d.delivery_id, s.organization_id, s.organization_id IS NOT NULL AS resolved
FROM webhook_deliveries d
LEFT JOIN (SELECT * FROM data_sources WHERE kind = 'payment_webhook') s USING (data_source_id)
"""
