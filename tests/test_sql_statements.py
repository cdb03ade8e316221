"""Every job with a SQL statement returns exactly what DuckDB returns for
that statement over the same tables (sf0.01 and the odd-rows copy)."""

import os

import pytest

from compare import assert_same, duckdb_over
from conftest import data_dir
from returnscope.plans import claims, claims_sql, events, ingest, ingest_sql, insights, insights_sql
from returnscope.plans import modeling, modeling_sql, orders, orders_sql, training, benchmark

CASES = [
    (orders.exact_duplicate_drop, orders_sql.EXACT_DUPLICATE_DROP_SQL),
    (orders.duplicate_classification, orders_sql.DUPLICATE_CLASSIFICATION_SQL),
    (orders.duplicate_report, orders_sql.DUPLICATE_REPORT_SQL),
    (orders.granularity_report, orders_sql.GRANULARITY_REPORT_SQL),
    (orders.order_level_rollup, orders_sql.ORDER_LEVEL_ROLLUP_SQL),
    (orders.date_validity, orders_sql.DATE_VALIDITY_SQL),
    (orders.amount_validity, orders_sql.AMOUNT_VALIDITY_SQL),
    (orders.history_span_days, orders_sql.HISTORY_SPAN_DAYS_SQL),
    (orders.feature_contract_status, orders_sql.FEATURE_CONTRACT_STATUS_SQL),
    (orders.readiness_level, orders_sql.READINESS_LEVEL_SQL),
    (orders.label_lifecycle_state, orders_sql.LABEL_LIFECYCLE_STATE_SQL),
    (orders.lifecycle_summary, orders_sql.LIFECYCLE_SUMMARY_SQL),
    (orders.supervised_orders, orders_sql.SUPERVISED_ORDERS_SQL),
    (orders.readiness_gate, orders_sql.READINESS_GATE_SQL),
    (modeling.label_known_time, modeling_sql.LABEL_KNOWN_TIME_SQL),
    (modeling.historical_return_rates, modeling_sql.HISTORICAL_RETURN_RATES_SQL),
    (modeling.prior_order_history, modeling_sql.PRIOR_ORDER_HISTORY_SQL),
    (modeling.order_calendar_amount_features, modeling_sql.ORDER_CALENDAR_AMOUNT_FEATURES_SQL),
    (modeling.temporal_split, modeling_sql.TEMPORAL_SPLIT_SQL),
    (modeling.validation_ranking_metrics, modeling_sql.VALIDATION_RANKING_METRICS_SQL),
    (modeling.decision_threshold_selection, modeling_sql.DECISION_THRESHOLD_SELECTION_SQL),
    (modeling.confusion_counts, modeling_sql.CONFUSION_COUNTS_SQL),
    (modeling.classification_metrics, modeling_sql.CLASSIFICATION_METRICS_SQL),
    (modeling.threshold_sweep, modeling_sql.THRESHOLD_SWEEP_SQL),
    (modeling.financial_exposure, modeling_sql.FINANCIAL_EXPOSURE_SQL),
    (training.model_version_ledger, claims_sql.MODEL_VERSION_LEDGER_SQL),
    (insights.segment_diagnosis, insights_sql.SEGMENT_DIAGNOSIS_SQL),
    (insights.top_finding, insights_sql.TOP_FINDING_SQL),
    (insights.top_findings_per_dimension, insights_sql.TOP_FINDINGS_PER_DIMENSION_SQL),
    (insights.segment_before_counts, insights_sql.SEGMENT_BEFORE_COUNTS_SQL),
    (insights.return_rate_drift, insights_sql.RETURN_RATE_DRIFT_SQL),
    (insights.amount_distribution_drift, insights_sql.AMOUNT_DISTRIBUTION_DRIFT_SQL),
    (insights.categorical_drift, insights_sql.CATEGORICAL_DRIFT_SQL),
    (insights.missingness_drift, insights_sql.MISSINGNESS_DRIFT_SQL),
    (insights.order_risk_table, insights_sql.ORDER_RISK_TABLE_SQL),
    (insights.risk_level_counts, insights_sql.RISK_LEVEL_COUNTS_SQL),
    (benchmark.scenario_detection, claims_sql.SCENARIO_DETECTION_SQL),
    (claims.claim_reason_normalization, claims_sql.CLAIM_REASON_NORMALIZATION_SQL),
    (claims.image_evidence_signal, claims_sql.IMAGE_EVIDENCE_SIGNAL_SQL),
    (claims.claim_evidence_signals, claims_sql.CLAIM_EVIDENCE_SIGNALS_SQL),
    (claims.claim_status, claims_sql.CLAIM_STATUS_SQL),
    (claims.claims_summary, claims_sql.CLAIMS_SUMMARY_SQL),
    (claims.claim_review_batch, claims_sql.CLAIM_REVIEW_BATCH_SQL),
    (claims.claim_customer_return_history, claims_sql.CLAIM_CUSTOMER_RETURN_HISTORY_SQL),
    (claims.tenant_store_upsert, claims_sql.TENANT_STORE_UPSERT_SQL),
    (claims.tenant_record_listing, claims_sql.TENANT_RECORD_LISTING_SQL),
    (claims.tenant_ownership_check, claims_sql.TENANT_OWNERSHIP_CHECK_SQL),
    (events.resolve_event_tenant, ingest_sql.RESOLVE_EVENT_TENANT_SQL),
    (ingest.refunded_payment_ids, ingest_sql.REFUNDED_PAYMENT_IDS_SQL),
    (ingest.ingest_payment_pages, ingest_sql.INGEST_PAYMENT_PAGES_SQL),
    (ingest.ingest_marketplace_exports, ingest_sql.INGEST_MARKETPLACE_EXPORTS_SQL),
    (ingest.incremental_order_sync, ingest_sql.INCREMENTAL_ORDER_SYNC_SQL),
]

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_statement(spark, job, sql, scale):
    root = data_dir(scale)
    if not os.path.isdir(root):
        pytest.skip(f"no {scale} tables")
    assert_same(job(spark, root), duckdb_over(root), sql)
