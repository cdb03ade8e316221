"""End-to-end runs: the per-tenant organization run, its stored report
documents, and the offline report over landed CSV exports.

One run serves every tenant at once. Per-tenant results are small tables
(one row per organization) joined into a nested document with ``struct``;
documents are written as JSON partitioned by organization. Organizations
whose data is not ready get an "abstained" document with the reasons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnscope.functions.columns import join_null_safe
from returnscope.operators import dedup, diagnosis, evaluate, quality, risk, rollup
from returnscope.operators import model as models_op
from returnscope.plans.insights import drift_report_of, labelled_orders, order_risk_table_of
from returnscope.plans.orders import readiness_gate_tables
from returnscope.plans.training import labelled_versions, ledger_rows, train
from returnscope.schema import DIAGNOSIS_DIMENSIONS, ORG
from returnscope.session import new_run_folder, read_stored
from returnscope.sources import exports, model_ledger, tenant_store
from returnscope.sources.tables import read_table

DOCUMENT_COLUMNS = ("organization_id", "run_status", "scope", "document")


def _thresholds(spark: SparkSession, models: list[models_op.TenantModel]) -> DataFrame:
    return spark.createDataFrame(
        [(m.organization_id, m.run_id, m.model_name, float(m.threshold), m.validation_auc.get(m.model_name), m.n_train_rows) for m in models],
        "organization_id string, run_id string, model_name string, threshold double, validation_auc double, n_train_rows bigint",
    )


def _scored_test_rows(models, data: DataFrame, orders: DataFrame, thresholds: DataFrame) -> DataFrame:
    scores = models_op.score_tenants(models, data.filter(F.col("split") == "test"))
    attrs = orders.select(ORG, "order_id", F.col("return_event").alias("y"), "amount", "order_date", *DIAGNOSIS_DIMENSIONS)
    scored = join_null_safe(scores, attrs, [ORG, "order_id"], "inner")
    return scored.join(thresholds.select(ORG, "threshold"), ORG, "inner")


def _split_sizes(data: DataFrame) -> DataFrame:
    parts = ("train", "validation", "test")
    sizes = data.groupBy(ORG).agg(*[F.count_if(F.col("split") == p).cast("bigint").alias(f"{p}_n") for p in parts])
    return sizes.select(ORG, F.struct(*[f"{p}_n" for p in parts]).alias("split"))


def _leading_findings(diag: DataFrame) -> DataFrame:
    """The first findings of each dimension as one array (at most five a dimension)."""
    place = F.array_position(F.array(*map(F.lit, DIAGNOSIS_DIMENSIONS)), F.col("dimension")).alias("place")
    rows = diagnosis.top_findings_per_dimension(diag).groupBy(ORG).agg(
        F.array_sort(F.collect_list(F.struct(place, "rank", "dimension", "segment", "relative_risk"))).alias("f")
    )
    brief = lambda x: F.struct(x["dimension"].alias("dimension"), x["segment"].alias("segment"), x["relative_risk"].alias("relative_risk"))
    return rows.select(ORG, F.transform("f", brief).alias("findings"))


def _model_results(spark: SparkSession, orders: DataFrame, ready: list[str], out: str, store: str, interventions: DataFrame | None, scopes: dict[str, str] | None = None) -> DataFrame | None:
    """Per ready organization: model, metrics, exposure, finding, risk bands,
    before-counts, drift and verification, as one row of structs."""
    if not ready:
        return None
    models, data = train(orders.filter(F.col(ORG).isin(ready)), out, organizations=ready, include_trees=True)
    if not models:
        return None
    model_ledger.append_runs(ledger_rows(spark, models, scopes), f"{out}/ledger")
    ledger = labelled_versions(model_ledger.read_versions(spark, f"{out}/ledger")).select("run_id", "version", "label")
    thresholds = _thresholds(spark, models)
    scored = _scored_test_rows(models, data, orders, thresholds)
    scored.write.mode("overwrite").partitionBy(ORG).parquet(f"{out}/scored_test")
    scored = read_stored(spark, f"{out}/scored_test")
    t = F.col("threshold")
    confusion = evaluate.confusion_counts(scored, t)
    metrics = evaluate.classification_metrics(confusion.join(thresholds.select(ORG, "threshold"), ORG), "threshold")
    exposure = evaluate.financial_exposure(scored, t)
    labelled = scored.withColumnRenamed("y", "return_event")
    diag = diagnosis.segment_diagnosis(labelled)
    finding = diagnosis.top_finding(diag)
    advice = diagnosis.finding_recommendations(finding)
    before = diagnosis.segment_before_counts(labelled, finding)
    table = order_risk_table_of(scored, t)
    tenant_store.store_records(tenant_store.as_records(table, "order_risk_result", F.col("order_id")), store)
    bands = risk.risk_level_counts(table)
    drift = drift_report_of(orders.filter(F.col(ORG).isin(ready)), out)
    parts = thresholds.join(ledger, "run_id", "left").select(
        ORG, F.struct("run_id", "model_name", "threshold", "validation_auc", "n_train_rows", "version", "label").alias("model")
    )
    joins = [
        (metrics.select(ORG, F.struct(*[c for c in metrics.columns if c != ORG]).alias("metrics"))),
        (confusion.select(ORG, F.struct("tp", "fp", "tn", "fn", "n").alias("confusion"))),
        (exposure.select(ORG, F.struct(*[c for c in exposure.columns if c != ORG]).alias("exposure"))),
        (finding.select(ORG, F.struct(*[c for c in finding.columns if c != ORG]).alias("top_finding"))),
        (advice.select(ORG, F.struct("dimension_label", "segment_label", "recommendation", "summary").alias("recommendation"))),
        (before.select(ORG, F.struct("dimension", "segment", "seg_n", "seg_returns", "before_rate").alias("before_counts"))),
        (_split_sizes(data)),
        (evaluate.ranking_metrics(scored).select(ORG, F.struct("roc_auc", "average_precision").alias("ranking"))),
        (_leading_findings(diag)),
        (bands.select(ORG, F.struct("n_high", "n_medium", "n_low").alias("risk_levels"))),
        (drift.select(ORG, F.struct("overall_status", "signals").alias("drift"))),
    ]
    if interventions is not None:
        checks = diagnosis.before_after_verification(labelled_orders(orders), interventions)
        checks = checks.join(interventions.select("intervention_id", ORG, "dimension", "segment_value"), "intervention_id")
        joins.append(
            checks.groupBy(ORG).agg(
                F.array_sort(F.collect_list(F.struct(*[c for c in checks.columns if c != ORG]))).alias("verifications")
            )
        )
    for j in joins:
        parts = parts.join(j, ORG, "left")
    return parts


def organization_runs(
    spark: SparkSession, root: str, out: str, store: str, interventions: DataFrame | None, table: str = "order_lines"
) -> DataFrame:
    """Run every tenant and return one row per organization: readiness and scope, and for
    ready ones a struct per section of the run. Written once, as several outputs read it."""
    orders, report = readiness_gate_tables(spark, root, out, table=table)
    scope = quality.model_scope_decision(report)
    base = report.join(scope, ORG).select(
        ORG, "status", "scope", "reason",
        F.struct(*[c for c in report.columns if c != ORG]).alias("readiness"),
    )
    scopes = {r[0]: r[1] for r in base.filter(F.col("status") == "READY").select(ORG, "scope").collect()}
    results = _model_results(spark, orders, sorted(scopes), out, store, interventions, scopes)
    runs = base if results is None else base.join(results, ORG, "left")
    runs.write.mode("overwrite").parquet(f"{out}/runs")
    return read_stored(spark, f"{out}/runs")


def run_documents(docs: DataFrame) -> DataFrame:
    """One nested document per organization run (ready: the full run; not ready: abstained with reasons)."""
    status = F.when(F.col("status") == "READY", F.lit("completed")).otherwise(F.lit("abstained"))
    payload = [c for c in docs.columns if c not in (ORG, "status")]
    return docs.select(
        ORG, status.alias("run_status"), "scope",
        F.to_json(F.struct(F.col(ORG), status.alias("run_status"), *payload)).alias("document"),
    )


def organization_run_documents(spark: SparkSession, root: str, out: str, store: str) -> DataFrame:
    return run_documents(organization_runs(spark, root, out, store, read_table(spark, root, "interventions")))


def write_documents(docs: DataFrame, path: str) -> None:
    docs.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(ORG).json(path)


# --- registered jobs -------------------------------------------------------


def organization_risk_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The full per-tenant run; documents go to ``<out>/documents`` and the
    risk tables and run records to the tenant result store."""
    out = out or new_run_folder(spark, "organization_run")
    store = f"{out}/result_store"
    docs = organization_run_documents(spark, root, out, store)
    write_documents(docs, f"{out}/documents")
    stored = spark.read.json(f"{out}/documents")
    tenant_store.store_records(
        stored.select(ORG, F.lit("organization_run").alias("kind"), F.col(ORG).alias("record_id"), F.col("document").alias("value"),
                      F.current_timestamp().alias("written_at")),
        store,
    )
    return stored.select(*DOCUMENT_COLUMNS)


def report_document_sink(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The persisted documents, one per organization run, read back from the sink."""
    out = out or new_run_folder(spark, "organization_run")
    docs = organization_run_documents(spark, root, out, f"{out}/result_store")
    write_documents(docs, f"{out}/documents")
    return spark.read.json(f"{out}/documents").select(*DOCUMENT_COLUMNS)


def offline_export_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Offline report over the landed exports of each organization: ingest,
    capability gate (files that can train), train, score the frozen test
    split, evaluate, exposure, diagnosis, recommendation and importance,
    written as one JSON document per organization."""
    out = out or new_run_folder(spark, "offline_report")
    lines, sources = read_table(spark, root, "export_lines"), read_table(spark, root, "data_sources")
    width = exports.header_width(lines)
    mapping = exports.column_mapping(lines, width)
    rows = exports.ingest_exports(lines, sources, mapping, width)
    caps = exports.export_capabilities(lines, sources, mapping, rows)
    trainable = rows.join(caps.filter("can_train").select("file_id"), "file_id", "left_semi").drop("file_id", "line_no")
    orders = rollup.order_level_rollup(dedup.exact_duplicate_drop(trainable))
    orders.write.mode("overwrite").partitionBy(ORG).parquet(f"{out}/orders")
    orders = read_stored(spark, f"{out}/orders")
    orgs = sorted(r[0] for r in orders.select(ORG).distinct().collect())
    models, data = train(orders, out, organizations=orgs)
    capabilities = caps.groupBy(ORG).agg(F.collect_list(F.struct(*[c for c in caps.columns if c != ORG])).alias("capabilities"))
    if not models:
        return capabilities.select(ORG, F.to_json(F.struct(ORG, "capabilities")).alias("document"))
    thresholds = _thresholds(spark, models)
    scored = _scored_test_rows(models, data, orders, thresholds)
    t = F.col("threshold")
    metrics = evaluate.classification_metrics(evaluate.confusion_counts(scored, t).join(thresholds.select(ORG, "threshold"), ORG), "threshold")
    exposure = evaluate.financial_exposure(scored, t)
    finding = diagnosis.top_finding(diagnosis.segment_diagnosis(scored.withColumnRenamed("y", "return_event")))
    advice = diagnosis.finding_recommendations(finding)
    importance = models_op.feature_importance(models_op.feature_weights(spark, models)).groupBy(ORG).agg(F.array_sort(F.collect_list(F.struct("rank", "feature", "weight", "direction"))).alias("feature_importance"))
    doc = (
        thresholds.select(ORG, F.struct("run_id", "model_name", "threshold", "validation_auc", "n_train_rows").alias("model"))
        .join(capabilities, ORG, "left")
        .join(metrics.select(ORG, F.struct(*[c for c in metrics.columns if c != ORG]).alias("metrics")), ORG, "left")
        .join(exposure.select(ORG, F.struct(*[c for c in exposure.columns if c != ORG]).alias("exposure")), ORG, "left")
        .join(finding.select(ORG, F.struct(*[c for c in finding.columns if c != ORG]).alias("top_finding")), ORG, "left")
        .join(advice.select(ORG, F.struct("recommendation", "summary").alias("recommendation")), ORG, "left")
        .join(importance, ORG, "left")
    )
    docs = doc.select(ORG, F.to_json(F.struct(*doc.columns)).alias("document"))
    docs.write.mode("overwrite").partitionBy(ORG).json(f"{out}/documents")
    return spark.read.json(f"{out}/documents").select(ORG, "document")
