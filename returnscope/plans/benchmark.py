"""Benchmark of the segment-diagnosis rule on cohorts with planted effects.

Scenarios are split reproducibly into dev / validation / test, stratified by
family; the diagnosis rule runs on every scenario in one grouped job and is
scored against the planted truth with bootstrap intervals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnscope.functions.columns import floor_div
from returnscope.operators import diagnosis, evaluate
from returnscope.operators.windows import dense_position
from returnscope.session import new_run_folder, read_stored
from returnscope.sources.tables import read_table

SPLIT_SEED = 42
DEV_PERCENT = 33
VALIDATION_PERCENT = 33


def benchmark_split_of(rows: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Seeded random permutation within each family: the first 33% dev, the
    next 33% validation, the rest test (33/33/34 of 100)."""
    scenarios = rows.groupBy("scenario_id").agg(F.max("family").alias("family"))
    h = F.xxhash64(F.col("scenario_id"), F.lit(seed))
    shuffled = scenarios.withColumn("__h", h).withColumn("__band", F.shiftright(F.col("__h"), 54))
    ranked = dense_position(shuffled, ["family"], "__band", [F.col("__h"), F.col("scenario_id")], name="__pos")
    sizes = scenarios.groupBy("family").agg(F.count(F.lit(1)).alias("__m"))
    dev_n = floor_div(F.col("__m") * DEV_PERCENT, 100)
    val_n = floor_div(F.col("__m") * VALIDATION_PERCENT, 100)
    split = (
        F.when(F.col("__pos") <= dev_n, F.lit("dev"))
        .when(F.col("__pos") <= dev_n + val_n, F.lit("validation"))
        .otherwise(F.lit("test"))
    )
    return ranked.join(sizes, "family").select("scenario_id", "family", split.alias("split"))


def diagnosis_benchmark_of(splits: DataFrame, detection: DataFrame, seed: int = SPLIT_SEED) -> tuple[DataFrame, DataFrame]:
    """Per split: confusion counts, precision/recall/F1 and bootstrap intervals;
    plus the per-scenario detail rows."""
    detail = splits.join(detection.drop("family"), "scenario_id").select(
        "scenario_id", "family", "split", "planted_effect", "detected", "correct"
    )
    scored = detail.select("split", F.col("detected").cast("double").alias("score"), F.col("planted_effect").alias("y"))
    counts = evaluate.confusion_counts(scored, 0.5, keys=("split",))
    metrics = counts.select(
        "split", F.col("n").alias("n_scenarios"), "tp", "fp", "tn", "fn",
        *evaluate.metric_columns(),
    )
    intervals = evaluate.bootstrap_precision_recall(counts, key="split", seed=seed)
    # A split may have no scenario at all, and still is part of the result.
    every = splits.sparkSession.createDataFrame([(s,) for s in ("dev", "validation", "test")], "split string")
    result = every.join(metrics, "split", "left").join(intervals, "split", "left")
    return result.fillna(0, ["n_scenarios", "tp", "fp", "tn", "fn"]), detail


# --- registered jobs -------------------------------------------------------


def benchmark_split(spark: SparkSession, root: str) -> DataFrame:
    return benchmark_split_of(read_table(spark, root, "scenario_rows"))


def scenario_detection(spark: SparkSession, root: str) -> DataFrame:
    return diagnosis.scenario_detection(read_table(spark, root, "scenario_rows"))


def diagnosis_benchmark(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Benchmark result per split; detail rows and one JSON result document
    per split are written under ``out``."""
    out = out or new_run_folder(spark, "diagnosis_benchmark")
    rows = read_table(spark, root, "scenario_rows")
    result, detail = diagnosis_benchmark_of(benchmark_split_of(rows), diagnosis.scenario_detection(rows))
    detail.write.mode("overwrite").partitionBy("split").parquet(f"{out}/detail")
    result.write.mode("overwrite").parquet(f"{out}/result")
    stored = read_stored(spark, f"{out}/result")
    stored.select("split", F.to_json(F.struct(*stored.columns)).alias("document")).write.mode("overwrite").partitionBy(
        "split"
    ).text(f"{out}/documents")
    return stored.select(
        "split", "n_scenarios", "tp", "fp", "tn", "fn", "precision", "recall", "f1",
        "precision_low", "precision_high", "recall_low", "recall_high",
    )
