"""SQL statements (DuckDB dialect) for claims, the result store and the
diagnosis benchmark."""

from returnscope.plans.orders_sql import ROLLUP_CTES

_REASONS = (
    ("DAMAGED", ("damaged", "broken", "defective", "arrived damaged", "product fault", "not working", "faulty")),
    ("WRONG_ITEM", ("wrong item", "wrong product", "incorrect item", "mismatched item")),
    ("SIZE_FIT", ("wrong size", "doesn't fit", "size issue", "too small", "too large")),
    ("NOT_AS_DESCRIBED", ("not as described", "different from listing", "misleading listing")),
    ("CHANGED_MIND", ("changed my mind", "no longer needed", "ordered by mistake")),
    ("LATE_DELIVERY", ("arrived late", "late delivery", "delayed")),
)


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


_REASON_CASE = "CASE WHEN claimed_reason IS NULL OR claimed_reason = '' THEN NULL " + " ".join(
    "WHEN " + " OR ".join(f"contains(lower(trim(claimed_reason)), {_q(s)})" for s in syns) + f" THEN '{cat}'"
    for cat, syns in _REASONS
) + " END"

CLAIM_REASON_NORMALIZATION_SQL = f"SELECT claim_id, {_REASON_CASE} AS normalized_reason FROM return_claims"

_IMAGE_CTE = """
img AS (
  SELECT c.claim_id, c.image_references[1] AS image_ref,
    CASE WHEN s.confidence IS NULL THEN NULL WHEN s.confidence < 0.3 THEN 'INCONCLUSIVE'
         WHEN s.manipulation_score >= 0.7 OR s.duplicate_score >= 0.7 OR s.authenticity_score <= 0.3 THEN 'SUSPICIOUS'
         ELSE 'NORMAL' END AS image_signal
  FROM return_claims c LEFT JOIN image_scores s ON s.image_ref = c.image_references[1]
  WHERE c.image_references IS NOT NULL AND len(c.image_references) > 0
)
"""

IMAGE_EVIDENCE_SIGNAL_SQL = f"WITH {_IMAGE_CTE} SELECT claim_id, image_ref, image_signal FROM img"

REVIEW_CTES = f"""{_IMAGE_CTE},
base AS (
  SELECT c.*, {_REASON_CASE} AS normalized_reason, img.image_signal,
    c.image_references IS NOT NULL AND len(c.image_references) > 0 AS has_images,
    c.order_date IS NOT NULL AND c.claim_timestamp IS NOT NULL AS timeline_ok,
    c.delivery_status IS NULL OR c.delivery_status = '' AS delivery_unknown
  FROM return_claims c LEFT JOIN img USING (claim_id)
),
b2 AS (
  SELECT *, NOT delivery_unknown AND lower(trim(delivery_status)) IN ('undelivered', 'lost', 'returned_to_sender')
    AND coalesce(normalized_reason IN ('DAMAGED', 'WRONG_ITEM', 'SIZE_FIT'), false) AS conflict
  FROM base
),
sig AS (
  SELECT *,
    list_filter([CASE WHEN timeline_ok THEN 'TIMELINE_OK' END,
                 CASE WHEN NOT delivery_unknown AND NOT conflict THEN 'DELIVERY_OK' END,
                 CASE WHEN customer_prior_return_count < 3 THEN 'HISTORY_OK' END,
                 CASE WHEN image_signal = 'NORMAL' THEN 'IMAGE_NORMAL' END], lambda x: x IS NOT NULL) AS supporting,
    list_filter([CASE WHEN conflict THEN 'DELIVERY_CONFLICT' END,
                 CASE WHEN customer_prior_return_count >= 3 THEN 'HISTORY_ELEVATED' END,
                 CASE WHEN image_signal = 'SUSPICIOUS' THEN 'IMAGE_SUSPICIOUS' END], lambda x: x IS NOT NULL) AS contradictory,
    list_filter([CASE WHEN normalized_reason IS NULL THEN 'REASON_UNNORMALIZED' END,
                 CASE WHEN NOT timeline_ok THEN 'TIMELINE_UNVERIFIED' END,
                 CASE WHEN delivery_unknown THEN 'DELIVERY_UNKNOWN' END,
                 CASE WHEN customer_prior_return_count IS NULL THEN 'HISTORY_UNKNOWN' END,
                 CASE WHEN image_signal = 'INCONCLUSIVE' THEN 'IMAGE_INCONCLUSIVE'
                      WHEN image_signal IS NULL AND has_images THEN 'IMAGES_NOT_ANALYSED'
                      WHEN NOT has_images THEN 'NO_IMAGES' END], lambda x: x IS NOT NULL) AS missing
  FROM b2
),
st AS (
  SELECT *,
    CASE WHEN len(contradictory) >= 2 THEN 'SUSPICIOUS' WHEN len(contradictory) = 1 THEN 'NEEDS_REVIEW'
         WHEN len(list_filter(missing, lambda x: x <> 'NO_IMAGES')) >= 3 THEN 'INDETERMINATE'
         WHEN len(supporting) > 0 AND len(list_filter(missing, lambda x: x <> 'NO_IMAGES')) = 0 THEN 'SUPPORTED'
         ELSE 'NEEDS_REVIEW' END AS status,
    CASE WHEN len(contradictory) >= 2 THEN 'high' WHEN len(contradictory) = 1 THEN 'medium'
         WHEN len(list_filter(missing, lambda x: x <> 'NO_IMAGES')) >= 3 THEN 'low'
         WHEN len(supporting) > 0 AND len(list_filter(missing, lambda x: x <> 'NO_IMAGES')) = 0 THEN 'medium'
         ELSE 'low' END AS confidence
  FROM sig
)
"""

CLAIM_EVIDENCE_SIGNALS_SQL = f"WITH {REVIEW_CTES} SELECT claim_id, supporting, contradictory, missing FROM st"

CLAIM_STATUS_SQL = f"""
WITH {REVIEW_CTES}
SELECT claim_id, organization_id, status, confidence, status <> 'SUPPORTED' AS human_review_recommended FROM st
"""

CLAIMS_SUMMARY_SQL = f"""
WITH {REVIEW_CTES}
SELECT organization_id, count(*) AS n_claims, count(*) FILTER (WHERE status <> 'SUPPORTED') AS n_needs_review FROM st GROUP BY 1
"""

CLAIM_REVIEW_BATCH_SQL = f"""
WITH {REVIEW_CTES}
SELECT claim_id, organization_id, order_id, claimed_reason AS raw_reason, normalized_reason, status, confidence,
  supporting, contradictory, missing, status <> 'SUPPORTED' AS human_review_recommended, image_signal
FROM st
"""

_STORE_CTE = """
store AS (
  SELECT organization_id, kind, record_id, value, written_at, write_id FROM (
    SELECT *, row_number() OVER (PARTITION BY organization_id, kind, record_id ORDER BY write_id DESC) AS rn
    FROM tenant_writes WHERE organization_id IS NOT NULL AND organization_id <> ''
  ) WHERE rn = 1 AND op = 'put'
)
"""

TENANT_STORE_UPSERT_SQL = f"WITH {_STORE_CTE} SELECT * FROM store"

TENANT_RECORD_LISTING_SQL = f"""
WITH {_STORE_CTE}
SELECT record_id, value FROM store WHERE organization_id = 'org_copperleaf_home' AND kind = 'order_risk_result'
"""

TENANT_OWNERSHIP_CHECK_SQL = f"""
WITH {_STORE_CTE}
SELECT organization_id, kind, record_id FROM store
WHERE organization_id NOT IN (SELECT organization_id FROM data_sources)
"""

SCENARIO_DETECTION_SQL = """
WITH sc AS (SELECT scenario_id, max(family) AS family, bool_or(planted_effect) AS planted_effect FROM scenario_rows GROUP BY 1),
lab AS (SELECT * FROM scenario_rows WHERE return_event IS NOT NULL),
tot AS (SELECT scenario_id, count(*) AS n, sum(return_event::INTEGER) AS r FROM lab GROUP BY 1),
seg AS (SELECT scenario_id, count(*) AS sn, sum(return_event::INTEGER) AS sr FROM lab WHERE segment = 'target_segment' GROUP BY 1),
d AS (
  SELECT seg.scenario_id, sn, sr / sn AS p, (r - sr) / (n - sr - (sn - sr)) AS b, n - sn AS bn
  FROM seg JOIN tot USING (scenario_id)
),
w AS (
  SELECT *,
    greatest(0.0, (p + (1.96::DOUBLE * 1.96::DOUBLE) / (2.0 * sn)) / (1.0 + (1.96::DOUBLE * 1.96::DOUBLE) / sn)
      - 1.96 * sqrt(p * (1.0 - p) / sn + (1.96::DOUBLE * 1.96::DOUBLE) / (4.0 * sn * sn)) / (1.0 + (1.96::DOUBLE * 1.96::DOUBLE) / sn)) AS lo
  FROM d WHERE sn >= 15 AND bn > 0
),
det AS (
  SELECT scenario_id, lo > b AND (CASE WHEN b = 0 THEN 'Infinity'::DOUBLE ELSE p / b END) >= 1.3 AS detected FROM w
)
SELECT sc.scenario_id, family, planted_effect, coalesce(detected, false) AS detected,
  coalesce(detected, false) = planted_effect AS correct
FROM sc LEFT JOIN det USING (scenario_id)
"""

CLAIM_CUSTOMER_RETURN_HISTORY_SQL = f"""
WITH {ROLLUP_CTES},
c AS (
  SELECT c.claim_id, c.organization_id, c.claim_timestamp, r.customer_id
  FROM return_claims c LEFT JOIN rollup r ON r.organization_id = c.organization_id AND r.order_id = c.order_id
)
SELECT claim_id, customer_id,
  CASE WHEN customer_id IS NULL OR claim_timestamp IS NULL THEN NULL
       ELSE (SELECT count(*) FROM rollup o WHERE o.organization_id = c.organization_id AND o.customer_id = c.customer_id
             AND o.return_event AND o.return_date < c.claim_timestamp) END AS prior_returns
FROM c
"""

MODEL_VERSION_LEDGER_SQL = """
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY organization_id ORDER BY trained_at, run_id) AS version,
    count(*) OVER (PARTITION BY organization_id) AS n
  FROM model_runs
)
SELECT organization_id, run_id, version, version = n AS is_latest,
  CASE WHEN is_synthetic_demo THEN 'DEMO / SYNTHETIC' WHEN model_scope = 'MERCHANT_SPECIFIC' THEN 'MERCHANT HELD-OUT TEST'
       ELSE 'GLOBAL BASELINE' END AS label, model_name, threshold
FROM v
"""
