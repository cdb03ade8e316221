"""Model jobs: training per organization, scoring, importance, explanations
and the model-version ledger."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from returnscope.functions.columns import join_null_safe
from returnscope.operators import evaluate, features, group_models, group_trees, model, quality, split
from returnscope.plans.orders import readiness_gate_tables, stored_orders
from returnscope.schema import HISTORY_DIMENSIONS, ONE_HOT_DIMENSIONS, ORG
from returnscope.session import new_run_folder, path_exists, read_stored
from returnscope.sources import model_ledger
from returnscope.sources.tables import read_table


#: What the features and the split of an order are made of.
FEATURE_SOURCES = tuple(dict.fromkeys((ORG, "order_id", "order_date", "amount", *HISTORY_DIMENSIONS, *ONE_HOT_DIMENSIONS, "return_event", "return_date")))


def model_features(orders: DataFrame, hidden: DataFrame) -> DataFrame:
    """Features of every dated order as known when it was placed. The outcomes of
    ``hidden`` orders must not reach a score, so they are unknown to the history too."""
    marked = hidden.select(ORG, "order_id", F.lit(True).alias("__hidden"))
    known = join_null_safe(orders, marked, [ORG, "order_id"], "left")
    return _features_of_known(known.withColumn("return_event", F.when(F.col("__hidden").isNull(), F.col("return_event"))).drop("__hidden"))


def _features_of_known(known: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    feats = features.leakage_safe_features(known, carried)
    for dim in ("customer_id", "product_id"):
        # Without an earlier order the average would be that of all orders, later ones included.
        average = F.when(F.col(f"prior_order_count_{dim}") > 0, F.col(f"prior_avg_amount_{dim}")).otherwise(0.0)
        feats = feats.withColumn(f"prior_avg_amount_{dim}", average)
    return feats


def orders_with_split(orders: DataFrame) -> DataFrame:
    """Every dated order with its ``split``, null for those without a final outcome. Written once, as all features start from it."""
    states = quality.label_lifecycle_state(orders.where(F.col("order_date").isNotNull()).select(*FEATURE_SOURCES))
    final = (F.col("label_state") != "PENDING") & F.col("return_event").isNotNull()
    labelled = split.temporal_split(states.where(final)).select(*FEATURE_SOURCES, "split")
    others = states.where(~final).select(*FEATURE_SOURCES, F.lit(None).cast("string").alias("split"))
    return group_models.stored_step(labelled.union(others), new_run_folder(orders.sparkSession, "split_orders"))


def training_table(orders: DataFrame, path: str) -> DataFrame:
    """Feature rows with their split, written once partitioned by
    organization (every per-tenant fit then reads only its partition)."""
    rows = orders_with_split(orders).withColumn("outcome", F.col("return_event"))
    known = rows.withColumn("return_event", F.when(F.col("split").eqNullSafe("test"), None).otherwise(F.col("return_event")))
    table = _features_of_known(known, ("split", "outcome")).where(F.col("split").isNotNull()).withColumnRenamed("outcome", "return_event")
    table.write.mode("overwrite").partitionBy(ORG).parquet(path)
    return read_stored(orders.sparkSession, path)


def train(
    orders: DataFrame,
    out: str,
    organizations: list[str] | None = None,
    include_trees: bool = False,
    tree_rounds: int = model.TREE_ROUNDS,
    tree_step: float = model.TREE_LEARNING_RATE,
) -> tuple[list[model.TenantModel], DataFrame]:
    """Write the feature table, then fit every (or the given) organization."""
    data = training_table(orders, f"{out}/training_table")
    numeric = features.feature_columns(data.drop("split", "return_event"))
    if organizations is None:
        organizations = sorted(r[0] for r in data.select(ORG).distinct().collect())
    return model.fit_tenants(data, organizations, numeric, include_trees, tree_rounds=tree_rounds, tree_step=tree_step), data


def ledger_rows(spark: SparkSession, models: list[model.TenantModel], scopes: dict[str, str] | None = None) -> DataFrame:
    schema = T.StructType(
        [
            T.StructField("organization_id", T.StringType()),
            T.StructField("run_id", T.StringType()),
            T.StructField("trained_at", T.TimestampType()),
            T.StructField("model_scope", T.StringType()),
            T.StructField("model_name", T.StringType()),
            T.StructField("n_train_rows", T.LongType()),
            T.StructField("feature_names", T.ArrayType(T.StringType())),
            T.StructField("threshold", T.DoubleType()),
            T.StructField("is_synthetic_demo", T.BooleanType()),
            T.StructField("validation_auc", T.DoubleType()),
        ]
    )
    rows = [
        (
            m.organization_id, m.run_id, m.trained_at, (scopes or {}).get(m.organization_id, "MERCHANT_SPECIFIC"), m.model_name,
            m.n_train_rows, m.feature_names, m.threshold, False, m.validation_auc.get(m.model_name),
        )
        for m in models
    ]
    return spark.createDataFrame(rows, schema)


def labelled_versions(versions: DataFrame) -> DataFrame:
    """The ledger as merchants see it: each version with its label, and which one is the latest."""
    latest = versions.groupBy(F.col(ORG).alias("__org")).agg(F.max("version").alias("__max"))
    label = (
        F.when(F.col("is_synthetic_demo"), F.lit("DEMO / SYNTHETIC"))
        .when(F.col("model_scope") == "MERCHANT_SPECIFIC", F.lit("MERCHANT HELD-OUT TEST"))
        .otherwise(F.lit("GLOBAL BASELINE"))
    )
    return versions.join(latest, F.col(ORG).eqNullSafe(F.col("__org"))).select(
        ORG, "run_id", "version", (F.col("version") == F.col("__max")).alias("is_latest"), label.alias("label"), "model_name", "threshold"
    )


def _orders(spark: SparkSession, root: str) -> DataFrame:
    return stored_orders(spark, root)


# --- registered jobs -------------------------------------------------------


def train_return_risk_model(spark: SparkSession, root: str, out: str | None = None, compare_trees: bool = True) -> DataFrame:
    """Train every organization with labelled history (the offline path: no
    readiness gate); append one ledger version per trained organization.

    The models of all organizations are fitted together and kept in ``<out>/models`` and ``<out>/trees``.
    """
    out = out or new_run_folder(spark, "training")
    kinds = (model.LOGISTIC, model.TREES) if compare_trees else (model.LOGISTIC,)
    models, scored = joint_candidates(_orders(spark, root), out, kinds=kinds)
    quality = candidate_quality(models[model.LOGISTIC], scored, kinds)
    chosen = model.select_model(quality)
    thresholds = evaluate.decision_threshold_selection(join_null_safe(scored, F.broadcast(chosen), [ORG, "model_name"])).select(ORG, "threshold")
    each = [
        F.max(F.when(F.col("model_name") == kind, F.col(f"validation_{m}"))).alias(f"validation_{m}_{name}")
        for m in ("auc", "ap") for kind, name in ((model.LOGISTIC, "logistic"), (model.TREES, "trees"))
    ]
    runs = join_null_safe(models[model.LOGISTIC].select(ORG, F.col("n_train").alias("n_train_rows"), F.col("features").alias("feature_names")), chosen, [ORG])
    runs = join_null_safe(join_null_safe(runs, thresholds, [ORG], "left"), quality.groupBy(ORG).agg(*each), [ORG])
    runs = runs.where(F.col("n_train_rows") >= model.MIN_TRAIN_ROWS).withColumns(
        {
            "run_id": F.concat(F.lit("run-"), F.substring(F.replace(F.uuid(), F.lit("-"), F.lit("")), 1, 12)),
            "trained_at": F.date_trunc("second", F.current_timestamp()),
            "threshold": F.coalesce("threshold", F.lit(0.5)),
        }
    )
    runs.write.mode("overwrite").parquet(f"{out}/runs")  # a run keeps the id it was given
    runs = read_stored(spark, f"{out}/runs")
    auc = F.when(F.col("model_name") == model.TREES, F.col("validation_auc_trees")).otherwise(F.col("validation_auc_logistic"))
    versions = runs.select(
        ORG, "run_id", "trained_at", F.lit("MERCHANT_SPECIFIC").alias("model_scope"), "model_name", "n_train_rows", "feature_names",
        "threshold", F.lit(False).alias("is_synthetic_demo"), auc.alias("validation_auc"),
    )
    model_ledger.append_runs(versions, f"{out}/ledger")
    ledger = model_ledger.read_versions(spark, f"{out}/ledger")
    trained = runs.join(ledger.select("run_id", "version"), "run_id", "left").select(
        ORG, "run_id", "model_name", "n_train_rows", "threshold", "validation_auc_logistic", "validation_auc_trees",
        "validation_ap_logistic", "validation_ap_trees", F.size("feature_names").alias("n_features"), "version",
    )
    # An organization with too few labelled orders for a model stays in the result, with the reason.
    taught = read_stored(spark, f"{out}/training_table").groupBy(ORG).agg(F.count_if(F.col("split") == "train").alias("__n"))
    few = F.when(F.col("__n") < model.MIN_TRAIN_ROWS, F.lit(f"fewer than {model.MIN_TRAIN_ROWS} labelled training orders"))
    reason = F.when(F.col("run_id").isNull(), F.coalesce(few, F.lit("all training orders have the same outcome")))
    return join_null_safe(taught, trained, [ORG], "left").withColumn("reason", reason).drop("__n")


def joint_models(orders: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Logistic models of all organizations, fitted together on their training orders, and the inputs of every split order.

    Models saved in ``<out>/models`` by an earlier call are used again.
    """
    data = training_table(orders, f"{out}/training_table")
    numeric = features.feature_columns(data.drop("split", "return_event"))
    inputs = group_models.model_inputs(data, numeric)
    if not path_exists(orders.sparkSession, f"{out}/models"):
        taught = inputs.where("split = 'train'").withColumn("label", F.col("return_event"))
        group_models.fit_groups(taught, [ORG], numeric).write.parquet(f"{out}/models")
    return read_stored(orders.sparkSession, f"{out}/models"), inputs


def score_orders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Test-split orders of every organization that passes the readiness gate, scored by its own model."""
    out = out or new_run_folder(spark, "scoring")
    orders, report = readiness_gate_tables(spark, root, out, table=("order_lines", "settled_order_lines"))
    ready = orders.join(report.where("status = 'READY'").select(ORG), ORG, "left_semi")
    models, inputs = joint_models(ready, out)
    return group_models.score_groups(inputs.where("split = 'test'"), models, [ORG]).select(ORG, "order_id", "score")


def joint_candidates(
    orders: DataFrame, out: str, tree_rounds: int = model.TREE_ROUNDS, kinds: Sequence[str] = (model.LOGISTIC, model.TREES)
) -> tuple[dict[str, DataFrame], DataFrame]:
    """The candidate models of every organization by their kind, and the validation orders as each of them scores them.

    The models of all organizations are fitted together; an organization needs a returned and a kept training order.
    """
    linear, inputs = joint_models(orders, out)
    numeric = features.feature_columns(inputs.drop("split", "return_event", "values", "kinds"))
    inputs = inputs.withColumn("label", F.col("return_event"))
    validation = inputs.where("split = 'validation'")
    models, scores = {model.LOGISTIC: linear}, {model.LOGISTIC: group_models.score_groups(validation, linear, [ORG])}
    if model.TREES in kinds:
        trees = group_trees.fit_group_trees(
            inputs.where("split = 'train'"), [ORG], numeric, rounds=tree_rounds, depth=model.TREE_DEPTH, step=model.TREE_LEARNING_RATE
        )
        trees.write.mode("overwrite").parquet(f"{out}/trees")
        models[model.TREES] = read_stored(orders.sparkSession, f"{out}/trees")
        by_trees = group_trees.score_group_trees(validation, models[model.TREES], [ORG], "order_id")
        scores[model.TREES] = join_null_safe(by_trees, validation.select(ORG, "order_id", "label"), [ORG, "order_id"], "inner")
    scored = [s.select(ORG, F.lit(kind).alias("model_name"), "score", F.col("label").alias("y")) for kind, s in scores.items()]
    reduce(DataFrame.union, scored).write.mode("overwrite").parquet(f"{out}/validation_scores")
    return models, read_stored(orders.sparkSession, f"{out}/validation_scores")


def candidate_quality(fitted: DataFrame, scored: DataFrame, kinds: Sequence[str] = (model.LOGISTIC, model.TREES)) -> DataFrame:
    """How well each candidate of the ``fitted`` organizations ranks its validation orders; null if they can't tell."""
    ranked = evaluate.ranking_metrics(scored, [ORG, "model_name"])
    ranked = ranked.select(ORG, "model_name", F.col("roc_auc").alias("validation_auc"), F.col("average_precision").alias("validation_ap"))
    each = fitted.select(ORG, F.explode(F.array(*[F.lit(k) for k in kinds])).alias("model_name"))
    return join_null_safe(each, ranked, [ORG, "model_name"], "left")


def feature_importance(spark: SparkSession, root: str, out: str | None = None, tree_rounds: int = model.TREE_ROUNDS) -> DataFrame:
    """The ten strongest features of the model chosen for each organization, logistic or trees."""
    models, scored = joint_candidates(_orders(spark, root), out or new_run_folder(spark, "training"), tree_rounds)
    linear, trees = models[model.LOGISTIC], models[model.TREES]
    chosen = model.select_model(candidate_quality(linear, scored))
    pairs = linear.select(ORG, F.explode(F.arrays_zip("features", "weights")).alias("w"))
    weights = pairs.select(ORG, F.lit(model.LOGISTIC).alias("model_name"), F.col("w.features").alias("feature"), F.col("w.weights").alias("weight"))
    shares = group_trees.input_shares(trees, [ORG]).select(ORG, F.lit(model.TREES).alias("model_name"), "feature", "weight")
    return model.feature_importance(join_null_safe(weights.union(shares), chosen, [ORG, "model_name"], "inner"))


def order_explanations(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The three features that move the logistic score of each test order most."""
    out = out or new_run_folder(spark, "training")
    models, inputs = joint_models(_orders(spark, root), out)
    explained = group_models.explain_groups(inputs.where("split = 'test'"), models, [ORG], top=3)
    return explained.select(ORG, "order_id", F.col("contributions.feature").alias("top_features"), "contributions")


def model_version_ledger(spark: SparkSession, root: str, ledger: str | None = None) -> DataFrame:
    """Append the registered runs to the ``ledger`` and list all its versions. Runs it has already keep theirs."""
    ledger = ledger or new_run_folder(spark, "model_ledger")
    model_ledger.append_runs(read_table(spark, root, "model_runs"), ledger)
    return labelled_versions(model_ledger.read_versions(spark, ledger))
