"""Jobs for features, the temporal split and evaluation of a risk score.

Until a trained model scores the orders, the evaluation jobs use the
leakage-safe customer return rate as the score, so every metric is an exact
function of the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnscope.functions.columns import join_null_safe
from returnscope.operators import evaluate, features, model, quality, split
from returnscope.plans.orders import order_level_orders, stored_orders
from returnscope.session import new_run_folder, read_stored
from returnscope.schema import ORG

DEFAULT_THRESHOLD = 0.30
ORDER_ATTRIBUTES = ("amount", "category", "region", "fulfilment_method", "shipping_service", "order_date")


def split_orders(orders: DataFrame) -> DataFrame:
    """Temporal split of the orders with a final, non-null label."""
    return split.temporal_split(quality.supervised_orders(quality.label_lifecycle_state(orders)))


def customer_rate_scores(orders: DataFrame) -> DataFrame:
    """Leakage-safe customer return rate per order, used as a stand-in score."""
    rates = features.historical_return_rates(features.label_known_time(orders), dims=("customer_id",))
    return rates.select(ORG, "order_id", F.col("hist_return_rate").alias("score"))


def scored_rows(orders: DataFrame, part: str, scores: DataFrame | None = None) -> DataFrame:
    """Rows of one split part with ``score``, label ``y`` and order attributes."""
    keys = [ORG, "order_id"]
    parts = split_orders(orders).filter(F.col("split") == part).select(*keys, F.col("return_event").alias("y"))
    scores = customer_rate_scores(orders) if scores is None else scores
    joined = join_null_safe(parts, scores.select(*keys, "score"), keys)
    return join_null_safe(joined, orders.select(*keys, *ORDER_ATTRIBUTES), keys, "left")


def stored_scored_rows(spark: SparkSession, root: str, part: str, out: str | None = None) -> DataFrame:
    """Scored rows of one split part, written once: every evaluation reads
    them in several branches (histograms, totals, running sums)."""
    out = out or new_run_folder(spark, f"scored_{part}")
    scored_rows(stored_orders(spark, root, out), part).write.mode("overwrite").parquet(f"{out}/scored")
    return read_stored(spark, f"{out}/scored")


def test_rows(spark: SparkSession, root: str) -> DataFrame:
    return stored_scored_rows(spark, root, "test")


# --- registered jobs -------------------------------------------------------


def label_known_time(spark: SparkSession, root: str) -> DataFrame:
    return features.label_known_time(order_level_orders(spark, root)).select(ORG, "order_id", "label", "known_at")


def historical_return_rates(spark: SparkSession, root: str) -> DataFrame:
    return features.historical_return_rates(features.label_known_time(stored_orders(spark, root)))


def prior_order_history(spark: SparkSession, root: str) -> DataFrame:
    return features.prior_order_history(stored_orders(spark, root))


def order_calendar_amount_features(spark: SparkSession, root: str) -> DataFrame:
    return features.order_calendar_amount_features(order_level_orders(spark, root))


def leakage_safe_features(spark: SparkSession, root: str) -> DataFrame:
    """The feature matrix with one-hot vectors of the categorical attributes."""
    orders = stored_orders(spark, root)
    return model.with_one_hot(features.leakage_safe_features(orders), orders)


def temporal_split(spark: SparkSession, root: str) -> DataFrame:
    return split_orders(order_level_orders(spark, root)).select(ORG, "order_id", "position", "split")


def validation_ranking_metrics(spark: SparkSession, root: str) -> DataFrame:
    return evaluate.ranking_metrics(stored_scored_rows(spark, root, "validation"))


def decision_threshold_selection(spark: SparkSession, root: str) -> DataFrame:
    return evaluate.decision_threshold_selection(stored_scored_rows(spark, root, "validation"))


def confusion_counts(spark: SparkSession, root: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    return evaluate.confusion_counts(test_rows(spark, root), threshold)


def classification_metrics(spark: SparkSession, root: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    return evaluate.classification_metrics(evaluate.confusion_counts(test_rows(spark, root), threshold), threshold)


def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    return evaluate.threshold_sweep(test_rows(spark, root))


def bootstrap_metric_intervals(spark: SparkSession, root: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    return evaluate.bootstrap_precision_recall(evaluate.confusion_counts(test_rows(spark, root), threshold))


def financial_exposure(spark: SparkSession, root: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    return evaluate.financial_exposure(test_rows(spark, root), threshold)
