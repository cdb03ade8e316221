"""SQL statements (DuckDB dialect) for the feature, split and evaluation jobs.

The as-of features are stated as brute-force range joins (every pair of
orders compared), an independent statement of "labels known strictly
before the order".
"""

from returnscope.plans.orders_sql import ROLLUP_CTES

KNOWN_CTE = """
known AS (
  SELECT *,
    CASE WHEN return_event THEN 1 WHEN NOT return_event THEN 0 END AS label,
    CASE WHEN return_event AND return_date IS NOT NULL AND return_date >= order_date THEN return_date
         WHEN NOT return_event THEN order_date + INTERVAL 30 DAY END AS known_at
  FROM rollup WHERE order_date IS NOT NULL
)
"""

LABEL_KNOWN_TIME_SQL = f"WITH {ROLLUP_CTES}, {KNOWN_CTE} SELECT organization_id, order_id, label, known_at FROM known"

_HISTORY_DIMS = ("customer_id", "product_id", "category", "fulfilment_method", "region", "shipping_service")


def _rates_ctes(dims) -> str:
    long = " UNION ALL ".join(
        f"SELECT organization_id, order_id, order_date, known_at, label, '{d}' AS dimension, {d} AS value FROM known" for d in dims
    )
    return f"""
klong AS ({long}),
rseg AS (
  SELECT a.organization_id, a.order_id, a.dimension, count(b.label) AS c, coalesce(sum(b.label), 0) AS s
  FROM klong a LEFT JOIN klong b
    ON a.organization_id = b.organization_id AND a.dimension = b.dimension
   AND a.value IS NOT DISTINCT FROM b.value AND b.known_at < a.order_date AND b.label IS NOT NULL
  GROUP BY a.organization_id, a.order_id, a.dimension
),
overall AS (
  SELECT a.organization_id, a.order_id, count(b.label) AS cc, coalesce(sum(b.label), 0) AS ss
  FROM known a LEFT JOIN known b
    ON a.organization_id = b.organization_id AND b.known_at < a.order_date AND b.label IS NOT NULL
  GROUP BY a.organization_id, a.order_id
),
rates AS (
  SELECT rseg.organization_id, rseg.order_id, rseg.dimension,
    (s + 3 * CASE WHEN cc > 0 THEN ss / cc ELSE 0 END) / (c + 3) AS hist_return_rate,
    c AS hist_count
  FROM rseg JOIN overall o ON rseg.organization_id = o.organization_id AND rseg.order_id IS NOT DISTINCT FROM o.order_id
)
"""


HISTORICAL_RETURN_RATES_SQL = f"WITH {ROLLUP_CTES}, {KNOWN_CTE}, {_rates_ctes(_HISTORY_DIMS)} SELECT * FROM rates"

PRIOR_ORDER_HISTORY_SQL = f"""
WITH {ROLLUP_CTES},
base AS (
  SELECT organization_id, order_id, order_date, coalesce(amount, 0)::DECIMAL(32,6) AS amt, customer_id, product_id
  FROM rollup WHERE order_date IS NOT NULL AND order_id IS NOT NULL
),
om AS (SELECT organization_id, sum(amt)::DOUBLE / count(*) AS m FROM base GROUP BY 1),
plong AS (
  SELECT organization_id, order_id, order_date, amt, 'customer_id' AS dimension, customer_id AS value FROM base
  UNION ALL
  SELECT organization_id, order_id, order_date, amt, 'product_id' AS dimension, product_id AS value FROM base
),
q AS (
  SELECT a.organization_id, a.order_id, a.dimension, count(b.order_id) AS cnt, sum(b.amt) AS tot
  FROM plong a LEFT JOIN plong b
    ON a.organization_id = b.organization_id AND a.dimension = b.dimension AND a.value = b.value
   AND (b.order_date < a.order_date OR (b.order_date = a.order_date AND b.order_id < a.order_id))
  GROUP BY 1, 2, 3
)
SELECT q.organization_id, q.order_id, q.dimension, cnt AS prior_order_count,
  CASE WHEN cnt > 0 THEN tot::DOUBLE / cnt ELSE om.m END AS prior_avg_amount
FROM q JOIN om USING (organization_id)
"""

ORDER_CALENDAR_AMOUNT_FEATURES_SQL = f"""
WITH {ROLLUP_CTES}
SELECT organization_id, order_id, coalesce(amount, 0) AS amount,
  ln(1 + greatest(coalesce(amount, 0), 0)) AS log_amount,
  (isodow(order_date) - 1)::INTEGER AS order_dow, month(order_date)::INTEGER AS order_month,
  hour(order_date)::INTEGER AS order_hour,
  CASE WHEN category = 'Apparel' AND fulfilment_method = 'merchant_fulfilled' THEN 1 ELSE 0 END AS is_apparel_merchant,
  CASE WHEN fulfilment_method = 'third_party_fulfilled' AND shipping_service = 'Economy' THEN 1 ELSE 0 END AS is_third_party_economy
FROM rollup WHERE order_date IS NOT NULL
"""

SPLIT_CTE = """
sup AS (SELECT * FROM states WHERE label_state <> 'PENDING' AND return_event IS NOT NULL AND order_date IS NOT NULL),
ranked AS (
  SELECT organization_id, order_id, return_event,
    row_number() OVER (PARTITION BY organization_id ORDER BY order_date, order_id NULLS FIRST) AS position,
    count(*) OVER (PARTITION BY organization_id) AS n
  FROM sup
),
splits AS (
  SELECT organization_id, order_id, return_event, position,
    CASE WHEN position <= (n * 6) // 10 THEN 'train' WHEN position <= (n * 8) // 10 THEN 'validation' ELSE 'test' END AS split
  FROM ranked
)
"""

TEMPORAL_SPLIT_SQL = f"WITH {ROLLUP_CTES}, {SPLIT_CTE} SELECT organization_id, order_id, position, split FROM splits"


def scored_ctes(part: str) -> str:
    """CTE ``scored``: rows of one split part with the customer-rate score."""
    return f"""{ROLLUP_CTES}, {KNOWN_CTE}, {SPLIT_CTE}, {_rates_ctes(('customer_id',))},
scored AS (
  SELECT s.organization_id, s.order_id, s.return_event AS y, r.hist_return_rate AS score, o.amount,
    o.category, o.region, o.fulfilment_method, o.shipping_service, o.order_date
  FROM splits s
  JOIN rates r ON r.organization_id = s.organization_id AND r.order_id IS NOT DISTINCT FROM s.order_id
  JOIN rollup o ON o.organization_id = s.organization_id AND o.order_id IS NOT DISTINCT FROM s.order_id
  WHERE s.split = '{part}'
)
"""


CONFUSION_COUNTS_SQL = f"""
WITH {scored_ctes('test')}
SELECT organization_id,
  count(*) FILTER (WHERE score >= 0.3 AND y) AS tp, count(*) FILTER (WHERE score >= 0.3 AND NOT y) AS fp,
  count(*) FILTER (WHERE score < 0.3 AND NOT y) AS tn, count(*) FILTER (WHERE score < 0.3 AND y) AS fn,
  count(*) AS n
FROM scored GROUP BY 1
"""

_METRICS = """
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall,
  CASE WHEN tp + fp = 0 OR tp + fn = 0 THEN NULL
       WHEN tp / (tp + fp) + tp / (tp + fn) = 0 THEN 0.0
       ELSE 2.0 * (tp / (tp + fp)) * (tp / (tp + fn)) / (tp / (tp + fp) + tp / (tp + fn)) END AS f1
"""

CLASSIFICATION_METRICS_SQL = f"""
WITH c AS ({CONFUSION_COUNTS_SQL})
SELECT organization_id, 0.3::DOUBLE AS threshold, {_METRICS},
  CASE WHEN fp + tn > 0 THEN fp / (fp + tn) END AS fpr,
  CASE WHEN fn + tp > 0 THEN fn / (fn + tp) END AS fnr,
  tp + fp > 0 AS precision_defined, tp + fn > 0 AS recall_defined, fp + tn > 0 AS fpr_defined, fn + tp > 0 AS fnr_defined,
  tp + fn AS n_positive, fp + tn AS n_negative
FROM c
"""

THRESHOLD_SWEEP_SQL = f"""
WITH {scored_ctes('test')},
t AS (SELECT unnest([0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8])::DOUBLE AS threshold),
c AS (
  SELECT organization_id, threshold,
    count(*) FILTER (WHERE score >= threshold AND y) AS tp, count(*) FILTER (WHERE score >= threshold AND NOT y) AS fp,
    count(*) FILTER (WHERE score < threshold AND NOT y) AS tn, count(*) FILTER (WHERE score < threshold AND y) AS fn
  FROM scored CROSS JOIN t GROUP BY 1, 2
)
SELECT organization_id, threshold, tp, fp, tn, fn, {_METRICS} FROM c
"""

VALIDATION_RANKING_METRICS_SQL = f"""
WITH {scored_ctes('validation')},
pairs AS (
  SELECT p.organization_id,
    sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS num
  FROM scored p JOIN scored n ON p.organization_id = n.organization_id AND p.y AND NOT n.y
  GROUP BY 1
),
d AS (SELECT organization_id, score, count(*) FILTER (WHERE y) AS pos, count(*) AS cnt FROM scored GROUP BY 1, 2),
c AS (
  SELECT organization_id, pos,
    sum(pos) OVER (PARTITION BY organization_id ORDER BY score DESC) AS tp_cum,
    sum(cnt) OVER (PARTITION BY organization_id ORDER BY score DESC) AS n_cum
  FROM d
),
ap AS (SELECT organization_id, sum(pos * tp_cum / n_cum) AS num FROM c GROUP BY 1),
tot AS (SELECT organization_id, count(*) AS n, count(*) FILTER (WHERE y) AS n_pos FROM scored GROUP BY 1)
SELECT tot.organization_id, n, n_pos,
  CASE WHEN n_pos > 0 AND n > n_pos THEN pairs.num / (n_pos * (n - n_pos)) END AS roc_auc,
  CASE WHEN n_pos > 0 AND n > n_pos THEN ap.num / n_pos END AS average_precision
FROM tot LEFT JOIN pairs USING (organization_id) LEFT JOIN ap USING (organization_id)
"""

DECISION_THRESHOLD_SELECTION_SQL = f"""
WITH {scored_ctes('validation')},
t AS (SELECT round(0.05 + 0.005 * k, 3)::DOUBLE AS threshold FROM range(181) r(k)),
c AS (
  SELECT organization_id, threshold,
    count(*) FILTER (WHERE score >= threshold AND y) AS tp, count(*) FILTER (WHERE score >= threshold AND NOT y) AS fp,
    count(*) FILTER (WHERE score < threshold AND NOT y) AS tn, count(*) FILTER (WHERE score < threshold AND y) AS fn
  FROM scored CROSS JOIN t GROUP BY 1, 2
),
m AS (
  SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
    CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall
  FROM c
),
f AS (
  SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2.0 * precision * recall / (precision + recall) END AS f1,
    precision >= 0.7 AND recall >= 0.7 AS feasible
  FROM m
),
anyf AS (SELECT *, bool_or(feasible) OVER (PARTITION BY organization_id) AS any_feasible FROM f),
pool AS (SELECT * FROM anyf WHERE feasible OR NOT any_feasible),
best AS (
  SELECT *, row_number() OVER (PARTITION BY organization_id
    ORDER BY f1 DESC, precision + recall DESC, abs(threshold - 0.5) ASC, threshold ASC) AS rn
  FROM pool
)
SELECT organization_id, threshold, precision, recall, f1, tp, fp, fn, tn, feasible FROM best WHERE rn = 1
"""

FINANCIAL_EXPOSURE_SQL = f"""
WITH {scored_ctes('test')}
SELECT organization_id,
  round(coalesce(sum(amount::DECIMAL(32,6)) FILTER (WHERE score >= 0.3), 0), 2)::DOUBLE AS predicted_return_exposure,
  round(coalesce(sum(amount::DECIMAL(32,6)) FILTER (WHERE y), 0), 2)::DOUBLE AS observed_return_value,
  round(coalesce(sum(amount::DECIMAL(32,6)) FILTER (WHERE score >= 0.3 AND NOT y), 0), 2)::DOUBLE AS false_positive_exposure,
  round(coalesce(sum(amount::DECIMAL(32,6)) FILTER (WHERE score < 0.3 AND y), 0), 2)::DOUBLE AS false_negative_exposure,
  count(*) FILTER (WHERE score >= 0.3) AS n_high_risk_orders, count(*) AS n_total_orders,
  round(count(*) FILTER (WHERE score >= 0.3) / count(*), 4) AS pct_orders_high_risk
FROM scored GROUP BY 1
"""
