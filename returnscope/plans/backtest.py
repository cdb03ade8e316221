"""Replays of how models would have done had they been retrained regularly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnscope.functions.columns import join_null_safe
from returnscope.operators import evaluate, features, group_models, quality
from returnscope.plans.merchants import ready_merchants
from returnscope.plans.training import model_features
from returnscope.schema import ORG
from returnscope.session import new_run_folder, read_stored

MIN_TRAINING_ORDERS = 200
SETTLING_DAYS = 30


def monthly_examples(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """For settled orders with an outcome: the month they are scored in, and every month whose model may learn from them.

    A model of a month knows the orders placed at least 30 days before it whose outcome was known by then.
    """
    known = features.label_known_time(quality.label_lifecycle_state(orders).where(F.col("age_days") >= SETTLING_DAYS))
    known = known.where("return_event is not null").select(ORG, "order_id", "order_date", "known_at", F.col("return_event").alias("label"))
    scored = known.select(ORG, "order_id", "label", F.trunc("order_date", "month").alias("month_start"))
    months = scored.select(ORG, "month_start").distinct()
    ready_at = F.greatest(F.col("order_date") + F.expr(f"interval {SETTLING_DAYS} days"), "known_at")
    taught = known.where("known_at is not null").withColumn("ready_at", ready_at).join(F.broadcast(months), ORG)
    start = F.col("month_start").cast("timestamp")
    return scored, taught.where((start >= F.col("ready_at")) & (start > F.col("known_at"))).select(ORG, "order_id", "label", "month_start")


def monthly_retraining_backtest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per merchant and month: how well a model of what was known before the month ranks the month's orders.

    All months of all merchants are fitted together. Months with fewer than 200 training orders are left out.
    """
    out = out or new_run_folder(spark, "backtest")
    orders, _ = ready_merchants(spark, root, out)
    feats = model_features(orders, orders.limit(0))
    numeric = features.feature_columns(feats)
    scored, taught = monthly_examples(orders)
    # What is known stays known: an order is stored once, with the first month whose model may learn from it.
    first = taught.groupBy(ORG, "order_id").agg(F.min("month_start").alias("taught_from"))
    rows = group_models.model_inputs(feats, numeric).select(ORG, "order_id", "values", "kinds")
    rows = join_null_safe(join_null_safe(rows, scored, [ORG, "order_id"]), first, [ORG, "order_id"], "left")
    rows.write.parquet(f"{out}/inputs")
    inputs = read_stored(spark, f"{out}/inputs")
    keys = [ORG, "month_start"]
    lessons = inputs.where("taught_from is not null").withColumn("month_start", F.col("taught_from"))
    models = group_models.fit_groups(lessons, keys, numeric, min_rows=MIN_TRAINING_ORDERS, dates=inputs.select(*keys))
    models.write.parquet(f"{out}/models")
    models = read_stored(spark, f"{out}/models")
    rows = group_models.score_groups(inputs, models, keys)
    rows.select(*keys, "order_id", "score", F.col("label").alias("y")).write.parquet(f"{out}/scores")
    ranked = evaluate.ranking_metrics(read_stored(spark, f"{out}/scores"), keys)
    return models.select(*keys, "n_train").join(ranked, keys).select(
        *keys, "n_train", F.col("n").alias("n_scored"), F.col("n_pos").alias("n_returned"), "roc_auc"
    )
