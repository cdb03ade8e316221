"""SQL statements (DuckDB dialect) stating what the order-quality jobs return.

Each constant runs over the landed tables registered as views under their
table names. The tests compare the Spark jobs with these statements.
"""

# De-duplicated lines and the order-level roll-up, as reusable CTEs.
ROLLUP_CTES = """
dedup AS (SELECT DISTINCT * FROM order_lines),
grouped AS (
  SELECT organization_id, order_id,
    CASE WHEN min(merchant_id) = max(merchant_id) THEN min(merchant_id) END AS merchant_id,
    CASE WHEN min(data_source_id) = max(data_source_id) THEN min(data_source_id) END AS data_source_id,
    CASE WHEN min(product_id) = max(product_id) THEN min(product_id) END AS product_id,
    CASE WHEN min(customer_id) = max(customer_id) THEN min(customer_id) END AS customer_id,
    min(order_date) AS order_date,
    sum(amount::DECIMAL(32,6))::DOUBLE AS amount_sum,
    max(amount) AS amount_one,
    count(*) AS n_lines,
    CASE WHEN min(category) = max(category) THEN min(category) END AS category,
    CASE WHEN min(region) = max(region) THEN min(region) END AS region,
    CASE WHEN min(fulfilment_method) = max(fulfilment_method) THEN min(fulfilment_method) END AS fulfilment_method,
    CASE WHEN min(shipping_service) = max(shipping_service) THEN min(shipping_service) END AS shipping_service,
    CASE WHEN min(payment_status) = max(payment_status) THEN min(payment_status) END AS payment_status,
    CASE WHEN min(delivery_status) = max(delivery_status) THEN min(delivery_status) END AS delivery_status,
    CASE WHEN min(review_text) = max(review_text) THEN min(review_text) END AS review_text,
    bool_or(return_event) AS return_event,
    max(return_date) AS return_date,
    bool_or(refund_event) AS refund_event,
    bool_or(chargeback_event) AS chargeback_event,
    CASE WHEN min(ingested_at) = max(ingested_at) THEN min(ingested_at) END AS ingested_at
  FROM dedup GROUP BY organization_id, order_id
),
line_level AS (SELECT organization_id, max(n_lines) > 1 AS is_line FROM grouped GROUP BY organization_id),
rollup AS (
  SELECT g.organization_id, merchant_id, data_source_id, order_id, product_id, customer_id, order_date,
    CASE WHEN l.is_line THEN coalesce(amount_sum, 0.0) ELSE amount_one END AS amount,
    category, region, fulfilment_method, shipping_service, payment_status, delivery_status, review_text,
    return_event, return_date, refund_event, chargeback_event, ingested_at
  FROM grouped g JOIN line_level l USING (organization_id)
),
states AS (
  SELECT r.*,
    CASE WHEN order_date IS NULL THEN NULL
         ELSE floor((epoch_us(TIMESTAMP '2026-07-15 00:00:00') - epoch_us(order_date)) / 86400000000.0)::BIGINT END AS age_days,
    CASE WHEN return_event THEN 'RETURNED'
         WHEN order_date IS NULL THEN 'PENDING'
         WHEN floor((epoch_us(TIMESTAMP '2026-07-15 00:00:00') - epoch_us(order_date)) / 86400000000.0) < 30 THEN 'PENDING'
         ELSE 'NO_RETURN' END AS label_state
  FROM rollup r
)
"""

EXACT_DUPLICATE_DROP_SQL = "SELECT DISTINCT * FROM order_lines"

DUPLICATE_CLASSIFICATION_SQL = """
WITH g AS (
  SELECT organization_id, order_id, count(*) AS n_rows,
    count(DISTINCT product_id) + max(CASE WHEN product_id IS NULL THEN 1 ELSE 0 END) AS n_products,
    coalesce(max(return_event) <> min(return_event), false)
      OR coalesce(max(refund_event) <> min(refund_event), false)
      OR coalesce(max(chargeback_event) <> min(chargeback_event), false) AS conflict
  FROM order_lines GROUP BY organization_id, order_id
)
SELECT organization_id, order_id, n_rows, n_products,
  CASE WHEN n_products = n_rows THEN 'line_item' WHEN conflict THEN 'conflict' ELSE 'repeat' END AS duplicate_class
FROM g WHERE n_rows > 1
"""

DUPLICATE_REPORT_SQL = f"""
WITH cls AS ({DUPLICATE_CLASSIFICATION_SQL}),
d AS (
  SELECT o.organization_id, o.n - coalesce(x.n, 0) AS n_exact_duplicate_rows
  FROM (SELECT organization_id, count(*) AS n FROM order_lines GROUP BY 1) o
  LEFT JOIN (SELECT organization_id, count(*) AS n FROM (SELECT DISTINCT * FROM order_lines) GROUP BY 1) x USING (organization_id)
),
t AS (
  SELECT organization_id, count(*) AS n_duplicate_groups,
    count(*) FILTER (WHERE duplicate_class = 'line_item') AS n_line_item_groups,
    count(*) FILTER (WHERE duplicate_class = 'conflict') AS n_conflict_groups
  FROM cls GROUP BY 1
),
e AS (
  SELECT organization_id, list(order_id ORDER BY order_id) AS ids
  FROM (SELECT organization_id, order_id, row_number() OVER (PARTITION BY organization_id ORDER BY order_id) AS rn
        FROM cls WHERE duplicate_class = 'conflict' AND order_id IS NOT NULL) WHERE rn <= 50
  GROUP BY 1
)
SELECT d.organization_id, d.n_exact_duplicate_rows,
  coalesce(t.n_duplicate_groups, 0) AS n_duplicate_groups,
  coalesce(t.n_line_item_groups, 0) AS n_line_item_groups,
  coalesce(t.n_conflict_groups, 0) AS n_conflict_groups,
  coalesce(e.ids, []::VARCHAR[]) AS conflict_examples
FROM d LEFT JOIN t USING (organization_id) LEFT JOIN e USING (organization_id)
"""

GRANULARITY_REPORT_SQL = """
WITH p AS (SELECT organization_id, order_id, count(*) AS n FROM (SELECT DISTINCT * FROM order_lines) GROUP BY 1, 2)
SELECT organization_id, sum(n)::BIGINT AS n_rows, count(*) AS n_orders, max(n) AS max_rows_per_order,
  CASE WHEN max(n) > 1 THEN 'line_item_level' ELSE 'order_level' END AS granularity
FROM p GROUP BY 1
"""

ORDER_LEVEL_ROLLUP_SQL = f"WITH {ROLLUP_CTES} SELECT * EXCLUDE (age_days, label_state) FROM states"

DATE_VALIDITY_SQL = f"""
WITH {ROLLUP_CTES}
SELECT organization_id, count(*) AS n_rows, count(*) FILTER (WHERE order_date IS NULL) AS n_invalid_dates,
  round(count(*) FILTER (WHERE order_date IS NULL) / count(*), 4) AS pct_invalid_dates,
  min(order_date) AS min_order_date, max(order_date) AS max_order_date
FROM rollup GROUP BY 1
"""

AMOUNT_VALIDITY_SQL = f"""
WITH {ROLLUP_CTES}
SELECT organization_id, count(*) FILTER (WHERE amount IS NULL) AS n_invalid_amounts,
  round(count(*) FILTER (WHERE amount IS NULL) / count(*), 4) AS pct_invalid_amounts,
  count(*) FILTER (WHERE amount < 0) AS n_negative_amounts
FROM rollup GROUP BY 1
"""

HISTORY_SPAN_DAYS_SQL = f"""
WITH {ROLLUP_CTES}
SELECT organization_id,
  floor((epoch_us(max(order_date)) - epoch_us(min(order_date))) / 86400000000.0)::BIGINT AS history_days
FROM rollup GROUP BY 1
"""

_CONTRACT_FIELDS = [
    ("order_id", "required", "REQUIRED"),
    ("order_date", "required", "REQUIRED"),
    ("amount", "required", "REQUIRED"),
    ("return_event", "target", "REQUIRED"),
    ("category", "recommended", "RECOMMENDED"),
    ("region", "recommended", "RECOMMENDED"),
    ("product_id", "recommended", "RECOMMENDED"),
    ("fulfilment_method", "optional", "OPTIONAL"),
    ("shipping_service", "optional", "OPTIONAL"),
    ("payment_status", "optional", "OPTIONAL"),
    ("delivery_status", "optional", "OPTIONAL"),
    ("review_text", "optional", "OPTIONAL"),
]

# Per-organization, per-field null share and status, as a CTE named contract.
CONTRACT_CTE = "contract AS (" + " UNION ALL ".join(
    f"SELECT organization_id, '{f}' AS field, '{t}' AS tier, avg(CASE WHEN {f} IS NULL THEN 1.0 ELSE 0.0 END) AS missing_fraction, "
    f"CASE WHEN avg(CASE WHEN {f} IS NULL THEN 1.0 ELSE 0.0 END) >= 0.8 THEN 'NOT_USABLE' ELSE '{s}' END AS status "
    f"FROM rollup GROUP BY organization_id"
    for f, t, s in _CONTRACT_FIELDS
) + ")"

FEATURE_CONTRACT_STATUS_SQL = f"WITH {ROLLUP_CTES}, {CONTRACT_CTE} SELECT * FROM contract"

READINESS_LEVEL_SQL = f"""
WITH {ROLLUP_CTES}, {CONTRACT_CTE}
SELECT organization_id,
  CASE WHEN bool_or(tier IN ('required', 'target') AND status IN ('NOT_USABLE', 'REQUIRED_MISSING')) THEN 'NOT_READY'
       WHEN bool_or(tier IN ('recommended', 'optional') AND status IN ('NOT_USABLE', 'NOT_AVAILABLE')) THEN 'PARTIALLY_SUPPORTED'
       ELSE 'FULLY_SUPPORTED' END AS readiness,
  count(*) FILTER (WHERE status = 'NOT_USABLE') AS n_unusable_fields
FROM contract GROUP BY 1
"""

LABEL_LIFECYCLE_STATE_SQL = f"WITH {ROLLUP_CTES} SELECT organization_id, order_id, label_state, age_days FROM states"

LIFECYCLE_SUMMARY_SQL = f"""
WITH {ROLLUP_CTES}
SELECT organization_id,
  count(*) FILTER (WHERE label_state = 'RETURNED') AS n_returned,
  count(*) FILTER (WHERE label_state = 'NO_RETURN') AS n_no_return,
  count(*) FILTER (WHERE label_state = 'PENDING') AS n_pending,
  count(*) AS n_total,
  (count(*) FILTER (WHERE label_state <> 'PENDING')) / count(*) AS target_completeness,
  count(*) FILTER (WHERE return_event IS NULL) AS n_null_label
FROM states GROUP BY 1
"""

SUPERVISED_ORDERS_SQL = f"""
WITH {ROLLUP_CTES}
SELECT organization_id, order_id, order_date, amount, return_event, label_state FROM states WHERE label_state <> 'PENDING'
"""

READINESS_GATE_SQL = f"""
WITH {ROLLUP_CTES}, {CONTRACT_CTE},
lvl AS (
  SELECT organization_id,
    CASE WHEN bool_or(tier IN ('required', 'target') AND status IN ('NOT_USABLE', 'REQUIRED_MISSING')) THEN 'NOT_READY'
         WHEN bool_or(tier IN ('recommended', 'optional') AND status IN ('NOT_USABLE', 'NOT_AVAILABLE')) THEN 'PARTIALLY_SUPPORTED'
         ELSE 'FULLY_SUPPORTED' END AS readiness,
    bool_or(tier IN ('required', 'target') AND status IN ('NOT_USABLE', 'REQUIRED_MISSING')) AS fail_required
  FROM contract GROUP BY 1
),
prof AS (
  SELECT organization_id, count(*) AS n_orders,
    count(*) FILTER (WHERE label_state IN ('RETURNED', 'NO_RETURN')) AS n_labeled,
    floor((epoch_us(max(order_date)) - epoch_us(min(order_date))) / 86400000000.0)::BIGINT AS history_days,
    count(*) FILTER (WHERE order_date IS NULL) > 0 AS fail_dates,
    count(*) FILTER (WHERE amount IS NULL) > 0 AS fail_non_numeric,
    count(*) FILTER (WHERE amount < 0) > 0 AS fail_negative,
    bool_or(order_id IS NULL) AS fail_null_id
  FROM states GROUP BY 1
),
raw AS (SELECT organization_id, count(*) AS n_raw_rows FROM order_lines GROUP BY 1),
flags AS (
  SELECT p.organization_id, l.readiness, r.n_raw_rows, p.n_orders, p.n_labeled, p.history_days,
    l.fail_required, p.fail_dates, p.fail_non_numeric, p.fail_negative, p.fail_null_id,
    p.n_labeled < 100 AS fail_labels, p.n_orders < 200 AS fail_orders,
    coalesce(p.history_days < 30, true) AS fail_history
  FROM prof p JOIN lvl l USING (organization_id) JOIN raw r USING (organization_id)
)
SELECT organization_id,
  CASE WHEN fail_required OR fail_dates OR fail_non_numeric OR fail_negative OR fail_null_id OR fail_labels OR fail_orders OR fail_history
       THEN 'NOT_READY' ELSE 'READY' END AS status,
  CASE WHEN fail_required OR fail_dates OR fail_non_numeric OR fail_negative OR fail_null_id OR fail_labels OR fail_orders OR fail_history
       THEN 'NOT_READY' ELSE readiness END AS readiness_label,
  n_raw_rows, n_orders, n_labeled, history_days, fail_required, fail_dates, fail_non_numeric, fail_negative,
  fail_null_id, fail_labels, fail_orders, fail_history
FROM flags
"""
