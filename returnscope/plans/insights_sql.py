"""SQL statements (DuckDB dialect) for diagnosis, drift and the risk table."""

from returnscope.plans.modeling_sql import SPLIT_CTE, scored_ctes
from returnscope.plans.orders_sql import ROLLUP_CTES

_DIMS = ("fulfilment_method", "category", "region", "shipping_service")


def diagnosis_ctes(source: str, prefix: str = "") -> str:
    """CTE ``{prefix}diag`` of the segment diagnosis over rows of ``source``
    (columns organization_id, y and the four dimensions)."""
    long = " UNION ALL ".join(
        f"SELECT organization_id, y::INTEGER AS y, '{d}' AS dimension, {d}::VARCHAR AS segment FROM {source}" for d in _DIMS
    )
    return f"""
{prefix}tot AS (SELECT organization_id, count(*) AS n_total, sum(y::INTEGER) AS r_total FROM {source} GROUP BY 1),
{prefix}seg AS (
  SELECT organization_id, dimension, segment, count(*) AS segment_n, sum(y) AS segment_returns
  FROM ({long}) WHERE segment IS NOT NULL GROUP BY 1, 2, 3
),
{prefix}d0 AS (
  SELECT s.organization_id, s.dimension, s.segment, s.segment_n, s.segment_returns,
    s.segment_returns / s.segment_n AS segment_return_rate,
    t.n_total - s.segment_n AS baseline_n,
    (t.r_total - s.segment_returns) / (t.n_total - s.segment_n) AS baseline_return_rate
  FROM {prefix}seg s JOIN {prefix}tot t USING (organization_id)
  WHERE s.segment_n >= 30 AND t.n_total - s.segment_n > 0
),
{prefix}d1 AS (
  SELECT *,
    (segment_return_rate + (1.96::DOUBLE * 1.96::DOUBLE) / (2.0 * segment_n)) / (1.0 + (1.96::DOUBLE * 1.96::DOUBLE) / segment_n) AS centre,
    1.96 * sqrt(segment_return_rate * (1.0 - segment_return_rate) / segment_n
               + (1.96::DOUBLE * 1.96::DOUBLE) / (4.0 * segment_n * segment_n)) / (1.0 + (1.96::DOUBLE * 1.96::DOUBLE) / segment_n) AS margin
  FROM {prefix}d0
),
{prefix}diag AS (
  SELECT organization_id, dimension, segment, segment_n, segment_returns, segment_return_rate, baseline_n,
    baseline_return_rate, greatest(0.0, centre - margin) AS ci_low, least(1.0, centre + margin) AS ci_high,
    CASE WHEN baseline_return_rate = 0 THEN 'Infinity'::DOUBLE ELSE segment_return_rate / baseline_return_rate END AS relative_risk,
    greatest(0.0, centre - margin) > baseline_return_rate AS statistically_supported,
    (CASE WHEN baseline_return_rate = 0 THEN 'Infinity'::DOUBLE ELSE segment_return_rate / baseline_return_rate END) >= 1.3 AS practically_significant
  FROM {prefix}d1
),
{prefix}top AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY organization_id ORDER BY relative_risk DESC,
      CASE dimension WHEN 'fulfilment_method' THEN 0 WHEN 'category' THEN 1 WHEN 'region' THEN 2 WHEN 'shipping_service' THEN 3 ELSE 4 END,
      segment) AS rn
    FROM {prefix}diag WHERE statistically_supported AND practically_significant
  ) WHERE rn = 1
)
"""


LABELLED_CTE = "lab AS (SELECT *, return_event AS y FROM states WHERE label_state <> 'PENDING' AND return_event IS NOT NULL)"

SEGMENT_DIAGNOSIS_SQL = f"WITH {ROLLUP_CTES}, {LABELLED_CTE}, {diagnosis_ctes('lab')} SELECT * FROM diag"

TOP_FINDING_SQL = f"""
WITH {ROLLUP_CTES}, {LABELLED_CTE}, {diagnosis_ctes('lab')}
SELECT organization_id, dimension, segment, relative_risk, segment_return_rate, baseline_return_rate, segment_n FROM top
"""

TOP_FINDINGS_PER_DIMENSION_SQL = f"""
WITH {ROLLUP_CTES}, {LABELLED_CTE}, {diagnosis_ctes('lab')},
r AS (
  SELECT *, row_number() OVER (PARTITION BY organization_id, dimension ORDER BY statistically_supported DESC,
    practically_significant DESC, relative_risk DESC, segment ASC) AS rank
  FROM diag
)
SELECT organization_id, dimension, rank::INTEGER AS rank, segment, relative_risk, statistically_supported, practically_significant
FROM r WHERE rank <= 5
"""

SEGMENT_BEFORE_COUNTS_SQL = f"""
WITH {scored_ctes('test')}, {diagnosis_ctes('scored')},
c AS (
  SELECT t.organization_id, t.dimension, t.segment, count(*) AS seg_n, count(*) FILTER (WHERE s.y) AS seg_returns
  FROM top t JOIN scored s ON s.organization_id = t.organization_id
   AND CASE t.dimension WHEN 'fulfilment_method' THEN s.fulfilment_method WHEN 'category' THEN s.category
                        WHEN 'region' THEN s.region WHEN 'shipping_service' THEN s.shipping_service END = t.segment
  GROUP BY 1, 2, 3
)
SELECT organization_id, dimension, segment, seg_n, seg_returns, seg_returns / seg_n AS before_rate FROM c WHERE seg_n >= 20
"""

_SIDE_ROWS = f"""{ROLLUP_CTES}, {SPLIT_CTE},
sides AS (
  SELECT s.organization_id, s.order_id, s.split,
    CASE s.split WHEN 'train' THEN 'reference' WHEN 'test' THEN 'current' END AS side,
    r.return_event, r.amount, r.category, r.region, r.fulfilment_method, r.shipping_service
  FROM splits s JOIN rollup r ON r.organization_id = s.organization_id AND r.order_id IS NOT DISTINCT FROM s.order_id
)
"""

_GRADE = "CASE WHEN {x} IS NULL THEN 'NORMAL' WHEN {x} < 0.05 THEN 'NORMAL' WHEN {x} < 0.15 THEN 'MILD_DRIFT' ELSE 'SIGNIFICANT_DRIFT' END"

RETURN_RATE_DRIFT_SQL = f"""
WITH {_SIDE_ROWS},
r AS (
  SELECT organization_id,
    avg(return_event::INTEGER::DOUBLE) FILTER (WHERE side = 'reference') AS reference_rate,
    avg(return_event::INTEGER::DOUBLE) FILTER (WHERE side = 'current') AS current_rate
  FROM sides GROUP BY 1
)
SELECT organization_id, reference_rate, current_rate, abs(current_rate - reference_rate) AS abs_diff,
  {_GRADE.format(x='abs(current_rate - reference_rate)')} AS status
FROM r
"""

AMOUNT_DISTRIBUTION_DRIFT_SQL = f"""
WITH {_SIDE_ROWS},
orgs AS (SELECT DISTINCT organization_id FROM sides),
a AS (SELECT * FROM sides WHERE amount IS NOT NULL AND side IS NOT NULL),
q AS (
  SELECT organization_id,
    count(*) FILTER (WHERE side = 'reference') AS n_ref, count(*) FILTER (WHERE side = 'current') AS n_cur,
    quantile_cont(amount, [0.2, 0.4, 0.6, 0.8]) FILTER (WHERE side = 'reference') AS e,
    quantile_cont(amount, 0.5) FILTER (WHERE side = 'reference') AS reference_median,
    quantile_cont(amount, 0.5) FILTER (WHERE side = 'current') AS current_median
  FROM a GROUP BY 1
),
b AS (
  SELECT a.organization_id,
    CASE WHEN amount <= e[1] THEN 0 WHEN amount <= e[2] THEN 1 WHEN amount <= e[3] THEN 2 WHEN amount <= e[4] THEN 3 ELSE 4 END AS bin
  FROM a JOIN q USING (organization_id) WHERE side = 'current'
),
bins AS (SELECT organization_id, k AS bin FROM orgs, range(5) t(k)),
shares AS (
  SELECT bins.organization_id, bins.bin, count(b.bin) AS c
  FROM bins LEFT JOIN b ON b.organization_id = bins.organization_id AND b.bin = bins.bin GROUP BY 1, 2
),
dev AS (
  SELECT s.organization_id, max(abs(s.c / q.n_cur - 0.2)) AS d FROM shares s JOIN q USING (organization_id) GROUP BY 1
),
fin AS (
  SELECT o.organization_id, q.n_ref, q.n_cur, q.e, q.reference_median, q.current_median, dev.d,
    coalesce(q.n_ref, 0) >= 20 AND coalesce(q.n_cur, 0) >= 20 AS enough,
    q.e[1] <> q.e[2] AND q.e[2] <> q.e[3] AND q.e[3] <> q.e[4] AS distinct_edges
  FROM orgs o LEFT JOIN q USING (organization_id) LEFT JOIN dev USING (organization_id)
)
SELECT organization_id,
  CASE WHEN enough THEN distinct_edges END AS binned,
  CASE WHEN enough AND distinct_edges THEN d END AS max_bin_deviation,
  CASE WHEN enough THEN reference_median END AS reference_median,
  CASE WHEN enough THEN current_median END AS current_median,
  CASE WHEN NOT enough THEN 'NORMAL' WHEN NOT distinct_edges THEN 'NORMAL' ELSE {_GRADE.format(x='d')} END AS status
FROM fin
"""

_CAT_DIMS = ("category", "region", "fulfilment_method", "shipping_service")

CATEGORICAL_DRIFT_SQL = f"""
WITH {_SIDE_ROWS},
orgs AS (SELECT DISTINCT organization_id FROM sides),
dims AS (SELECT unnest(['category', 'region', 'fulfilment_method', 'shipping_service']) AS dimension),
l AS ({" UNION ALL ".join(f"SELECT organization_id, side, '{d}' AS dimension, {d}::VARCHAR AS value FROM sides WHERE side IS NOT NULL AND {d} IS NOT NULL" for d in _CAT_DIMS)}),
pv AS (
  SELECT organization_id, dimension, value, count(*) FILTER (WHERE side = 'reference') AS r, count(*) FILTER (WHERE side = 'current') AS c
  FROM l GROUP BY 1, 2, 3
),
tot AS (SELECT organization_id, dimension, sum(r) AS rn, sum(c) AS cn FROM pv GROUP BY 1, 2),
tv AS (
  SELECT pv.organization_id, pv.dimension, 0.5 * sum(abs(r / rn - c / cn)) AS tv
  FROM pv JOIN tot USING (organization_id, dimension) GROUP BY 1, 2
),
nv AS (
  SELECT organization_id, dimension, list(value ORDER BY value) AS vals FROM (
    SELECT *, row_number() OVER (PARTITION BY organization_id, dimension ORDER BY value) AS rk
    FROM pv WHERE r = 0 AND c > 0) WHERE rk <= 10 GROUP BY 1, 2
)
SELECT o.organization_id, d.dimension,
  CASE WHEN coalesce(tot.rn, 0) > 0 AND coalesce(tot.cn, 0) > 0 THEN tv.tv END AS tv_distance,
  CASE WHEN coalesce(tot.rn, 0) > 0 AND coalesce(tot.cn, 0) > 0 THEN coalesce(nv.vals, []::VARCHAR[]) ELSE []::VARCHAR[] END AS new_values,
  CASE WHEN coalesce(tot.rn, 0) > 0 AND coalesce(tot.cn, 0) > 0 THEN {_GRADE.format(x='tv.tv')} ELSE 'NORMAL' END AS status
FROM orgs o CROSS JOIN dims d
LEFT JOIN tot ON tot.organization_id = o.organization_id AND tot.dimension = d.dimension
LEFT JOIN tv ON tv.organization_id = o.organization_id AND tv.dimension = d.dimension
LEFT JOIN nv ON nv.organization_id = o.organization_id AND nv.dimension = d.dimension
"""

_MISS_COLS = ("category", "region", "fulfilment_method", "shipping_service", "amount")

MISSINGNESS_DRIFT_SQL = f"""
WITH {_SIDE_ROWS},
m AS ({" UNION ALL ".join(
    f"SELECT organization_id, '{c}' AS column_name, "
    f"avg(CASE WHEN {c} IS NULL THEN 1.0 ELSE 0.0 END) FILTER (WHERE side = 'reference') AS reference_missing_rate, "
    f"avg(CASE WHEN {c} IS NULL THEN 1.0 ELSE 0.0 END) FILTER (WHERE side = 'current') AS current_missing_rate "
    f"FROM sides WHERE side IS NOT NULL GROUP BY 1" for c in _MISS_COLS)})
SELECT organization_id, column_name, reference_missing_rate, current_missing_rate,
  {_GRADE.format(x='abs(current_missing_rate - reference_missing_rate)')} AS status
FROM m
"""

RISK_TABLE_CTES = f"""{scored_ctes('test')}, {diagnosis_ctes('scored')},
flag AS (SELECT DISTINCT organization_id, dimension, segment FROM diag WHERE practically_significant),
sig AS (
  SELECT s.*, {", ".join(
      f"(SELECT count(*) > 0 FROM flag f WHERE f.organization_id = s.organization_id AND f.dimension = '{d}' AND f.segment = s.{d}) AS f_{d}"
      for d in ("fulfilment_method", "shipping_service", "category", "region"))}
  FROM scored s
),
lab AS (
  SELECT *,
    CASE fulfilment_method WHEN 'platform_fulfilled' THEN 'Platform fulfilment' WHEN 'third_party_fulfilled' THEN 'Third-party fulfilment'
      WHEN 'merchant_fulfilled' THEN 'Merchant fulfilment' ELSE fulfilment_method END AS fm_label,
    CASE shipping_service WHEN 'platform_fulfilled' THEN 'Platform fulfilment' WHEN 'third_party_fulfilled' THEN 'Third-party fulfilment'
      WHEN 'merchant_fulfilled' THEN 'Merchant fulfilment' ELSE shipping_service END AS ss_label,
    CASE category WHEN 'platform_fulfilled' THEN 'Platform fulfilment' WHEN 'third_party_fulfilled' THEN 'Third-party fulfilment'
      WHEN 'merchant_fulfilled' THEN 'Merchant fulfilment' ELSE category END AS cat_label,
    CASE region WHEN 'platform_fulfilled' THEN 'Platform fulfilment' WHEN 'third_party_fulfilled' THEN 'Third-party fulfilment'
      WHEN 'merchant_fulfilled' THEN 'Merchant fulfilment' ELSE region END AS reg_label
  FROM sig
),
arr AS (
  SELECT *, list_filter([
      {{'dimension': 'fulfilment_method', 'value': fm_label, 'flagged': f_fulfilment_method}},
      {{'dimension': 'shipping_service', 'value': ss_label, 'flagged': f_shipping_service}},
      {{'dimension': 'category', 'value': cat_label, 'flagged': f_category}},
      {{'dimension': 'region', 'value': reg_label, 'flagged': f_region}}], lambda x: x.value IS NOT NULL) AS signals
  FROM lab
),
tbl AS (
  SELECT organization_id, order_id, order_date, amount,
    round(0.03 + 0.94 * least(1.0, greatest(0.0, score)), 2) AS risk_score,
    CASE WHEN score >= 0.3 THEN 'high' WHEN score >= greatest(0.0, 0.3 - 0.2) THEN 'medium' ELSE 'low' END AS risk_level,
    score >= 0.3 AS predicted_high_risk, y AS actual_return, signals,
    CASE WHEN len(list_filter(signals, lambda x: x.flagged)) = 0 THEN 'Elevated model-predicted risk'
         ELSE array_to_string(list_transform(list_filter(signals, lambda x: x.flagged), lambda x: x.value)[1:2], ' + ') END AS key_reason
  FROM arr
)
"""

ORDER_RISK_TABLE_SQL = f"WITH {RISK_TABLE_CTES} SELECT * FROM tbl"

RISK_LEVEL_COUNTS_SQL = f"""
WITH {RISK_TABLE_CTES}
SELECT organization_id, count(*) FILTER (WHERE risk_level = 'high') AS n_high,
  count(*) FILTER (WHERE risk_level = 'medium') AS n_medium, count(*) FILTER (WHERE risk_level = 'low') AS n_low
FROM tbl GROUP BY 1
"""
