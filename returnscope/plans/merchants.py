"""Models of merchants whose books are settled before export: the full run,
the comparison of candidate models, one baseline for young merchants, and
scores of orders whose outcome is still open."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnscope.functions.columns import join_null_safe
from returnscope.operators import features, model, quality
from returnscope.plans import pipeline
from returnscope.plans.modeling import split_orders
from returnscope.plans.orders import readiness_gate_tables
from returnscope.plans.training import ledger_rows, model_features, train, training_table
from returnscope.schema import ORG
from returnscope.session import new_run_folder, read_stored
from returnscope.sources import model_ledger, tenant_store

LINES = "settled_order_lines"
#: Many small steps for the comparison of record; other jobs take few large ones.
COMPARED_ROUNDS, COMPARED_STEP = 300, 0.05
#: Name under which the model of all merchants together is fitted.
BASELINE = "all ready merchants"
MEDIUM_BELOW_THRESHOLD = 0.20


def ready_merchants(spark: SparkSession, root: str, out: str) -> tuple[DataFrame, dict[str, str]]:
    """Orders of the organizations that pass the readiness gate, and the model scope of each."""
    orders, report = readiness_gate_tables(spark, root, out, table=LINES)
    scopes = report.where("status = 'READY'").join(quality.model_scope_decision(report).select(ORG, "scope"), ORG)
    found = {r[ORG]: r["scope"] for r in scopes.select(ORG, "scope").collect()}
    return orders.where(F.col(ORG).isin(list(found))), found


def organization_risk_run_completed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The full run of every ready merchant, one row each; all documents are written too."""
    out = out or new_run_folder(spark, "merchant_run")
    runs = pipeline.organization_runs(spark, root, out, f"{out}/result_store", None, table=LINES)
    pipeline.write_documents(pipeline.run_documents(runs), f"{out}/documents")
    if "model" not in runs.columns:
        return spark.createDataFrame(
            [],
            "organization_id string, scope string, train_n bigint, validation_n bigint, test_n bigint, model_name string, threshold double, "
            "tp bigint, fp bigint, tn bigint, fn bigint, test_auc double, observed_return_value double, "
            "findings array<struct<dimension:string,segment:string,relative_risk:double>>, top_dimension string, top_segment string, drift_status string",
        )
    return runs.where("status = 'READY'").select(
        ORG, "scope", "split.*", "model.model_name", "model.threshold", "confusion.tp", "confusion.fp", "confusion.tn", "confusion.fn",
        F.col("ranking.roc_auc").alias("test_auc"), "exposure.observed_return_value",
        F.coalesce("findings", F.array().cast("array<struct<dimension:string,segment:string,relative_risk:double>>")).alias("findings"),
        F.col("top_finding.dimension").alias("top_dimension"), F.col("top_finding.segment").alias("top_segment"),
        F.col("drift.overall_status").alias("drift_status"),
    )


def candidate_model_comparison(
    spark: SparkSession, root: str, out: str | None = None, tree_rounds: int = COMPARED_ROUNDS, tree_step: float = COMPARED_STEP
) -> DataFrame:
    """Both candidate models of every ready merchant, with their quality on validation orders
    and the one chosen. The comparison is kept with the model version in ``<out>``."""
    out = out or new_run_folder(spark, "model_comparison")
    orders, scopes = ready_merchants(spark, root, out)
    models, data = train(orders, out, organizations=sorted(scopes), include_trees=True, tree_rounds=tree_rounds, tree_step=tree_step)
    model_ledger.append_runs(ledger_rows(spark, models, scopes), f"{out}/ledger")
    rows = [
        (m.organization_id, m.run_id, kind, m.validation_auc[kind], m.validation_ap[kind], kind == m.model_name)
        for m in models
        for kind in (model.LOGISTIC, model.TREES)
    ]
    compared = spark.createDataFrame(
        rows, f"{ORG} string, run_id string, model_name string, validation_auc double, validation_ap double, selected boolean"
    )
    sizes = data.groupBy(ORG).agg(*[F.count_if(F.col("split") == p).alias(n) for p, n in (("train", "n_train"), ("validation", "n_validation"))])
    compared.join(sizes, ORG).write.mode("overwrite").parquet(f"{out}/comparison")
    return read_stored(spark, f"{out}/comparison").select(
        ORG, "model_name", "n_train", "n_validation", "validation_auc", "validation_ap", "selected"
    )


def global_baseline_scoring(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Test orders of merchants with too short a history, scored by one model of all ready
    merchants. The model is saved in ``<out>/baseline``."""
    out = out or new_run_folder(spark, "baseline")
    orders, scopes = ready_merchants(spark, root, out)
    schema = f"{ORG} string, order_id string, score double, return_event boolean"
    if not scopes:
        return spark.createDataFrame([], schema)
    data = training_table(orders, f"{out}/training_table")
    numeric = features.feature_columns(data.drop("split", "return_event"))
    baseline = model.fit_tenant(data.withColumn(ORG, F.lit(BASELINE)), BASELINE, numeric, include_trees=False)
    if baseline is None:
        return spark.createDataFrame([], schema)
    baseline.model.write().save(f"{out}/baseline")
    young = [o for o, scope in scopes.items() if scope == "GLOBAL_BASELINE"]
    test = data.where(F.col(ORG).isin(young) & (F.col("split") == "test"))
    return model.score(baseline.model, test).select(ORG, "order_id", "score", "return_event")


def _latest_models(spark: SparkSession, store: str) -> dict[str, tuple[str, float]]:
    """Run and threshold of each organization's latest saved model."""
    versions = model_ledger.read_versions(spark, f"{store}/ledger")
    if versions is None:
        return {}
    last = F.max_by(F.struct("run_id", "threshold"), F.col("version")).alias("m")
    found = versions.groupBy(ORG).agg(last)
    return {r[ORG]: (r.m.run_id, r.m.threshold) for r in found.collect()}


def open_order_scoring(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Score every order whose return outcome is still open, by its merchant's saved model.

    ``store`` keeps models and ledger between calls: only merchants without a saved model
    are fitted, the others are scored by their latest one. Without it a new store is begun.
    """
    store = store or new_run_folder(spark, "order_scoring")
    run = new_run_folder(spark, "order_scoring_run")
    orders, scopes = ready_merchants(spark, root, run)
    new = sorted(set(scopes) - set(_latest_models(spark, store)))
    states = quality.label_lifecycle_state(orders)
    pending = states.where("label_state = 'PENDING'").select(ORG, "order_id")
    parts = split_orders(orders).select(ORG, "order_id", "split", "return_event")
    marked = join_null_safe(model_features(orders, pending), parts, [ORG, "order_id"], "left")
    is_open = pending.withColumn("open", F.lit(True))
    join_null_safe(marked, is_open, [ORG, "order_id"], "left").write.partitionBy(ORG).parquet(f"{run}/features")
    rows = read_stored(spark, f"{run}/features")
    if new:
        numeric = features.feature_columns(rows.drop("split", "return_event", "open"))
        models = model.fit_tenants(rows.drop("open"), new, numeric, include_trees=False)
        for m in models:
            m.model.write().save(f"{store}/models/{m.run_id}")
        # The ledger names a model only once it is saved.
        model_ledger.append_runs(ledger_rows(spark, models, scopes), f"{store}/ledger")
    scored = spark.createDataFrame([], f"{ORG} string, order_id string, score double, threshold double, model_scope string")
    for organization, (run_id, threshold) in sorted(_latest_models(spark, store).items()):
        if organization in scopes:
            own = model.score(PipelineModel.load(f"{store}/models/{run_id}"), rows.where(F.col("open") & (F.col(ORG) == organization)))
            scored = scored.union(own.select(ORG, "order_id", "score", F.lit(threshold), F.lit(scopes[organization])))
    score, threshold = F.col("score"), F.col("threshold")
    level = F.when(score >= threshold, F.lit("high")).when(score >= F.greatest(threshold - MEDIUM_BELOW_THRESHOLD, F.lit(0.0)), F.lit("medium"))
    placed = join_null_safe(scored, orders.select(ORG, "order_id", "order_date", "amount"), [ORG, "order_id"])
    result = placed.select(
        ORG, "order_id", "order_date", "amount", "model_scope", "score", "threshold", level.otherwise(F.lit("low")).alias("risk_level")
    )
    result.write.parquet(f"{run}/scores")
    result = read_stored(spark, f"{run}/scores")
    tenant_store.store_records(tenant_store.as_records(result, "open_order_score", F.col("order_id")), f"{store}/result_store")
    return result
