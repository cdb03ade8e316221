"""Jobs on how late returns come, what reviews say about them, and calibrated return probabilities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnscope.functions.columns import join_null_safe
from returnscope.operators import patterns, quality
from returnscope.plans.modeling import customer_rate_scores, split_orders
from returnscope.plans.orders import stored_orders
from returnscope.schema import ORG
from returnscope.session import new_run_folder, read_stored
from returnscope.sources.tables import order_lines


def return_delay_curve(spark: SparkSession, root: str, as_of=quality.DEFAULT_AS_OF) -> DataFrame:
    """Share of each merchant's orders that came back by each day after purchase."""
    return patterns.return_delay_curve(stored_orders(spark, root), as_of)


def return_review_words(spark: SparkSession, root: str) -> DataFrame:
    """Words in customer reviews that go along with returned orders."""
    supervised = quality.supervised_orders(quality.label_lifecycle_state(stored_orders(spark, root)))
    return patterns.return_review_words(order_lines(spark, root), supervised)


def calibrated_return_probability(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Return probability of every test order, by the frequencies seen at its score on validation orders.

    Each organization's calibration is kept in ``<out>/calibration`` for later scores.
    """
    out = out or new_run_folder(spark, "calibration")
    orders = stored_orders(spark, root, out)
    keys = [ORG, "order_id"]
    sides = split_orders(orders).where(F.col("split").isin("validation", "test")).select(*keys, "split", F.col("return_event").alias("y"))
    # Both sides in one table: each alone would take the history and the split of all orders again.
    rows = join_null_safe(sides, customer_rate_scores(orders), keys).withColumn("score", F.round("score", 9))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("split").parquet(f"{out}/scored")
    scored = read_stored(spark, f"{out}/scored")
    patterns.fit_calibration(scored.where("split = 'validation'")).write.mode("overwrite").parquet(f"{out}/calibration")
    found = patterns.calibrated(scored.where("split = 'test'"), read_stored(spark, f"{out}/calibration"))
    return found.select(ORG, "order_id", "score", "probability", F.col("y").alias("return_event"))
