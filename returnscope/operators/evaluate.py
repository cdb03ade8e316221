"""Evaluation of a per-order risk score against the return label.

Input rows carry ``organization_id``, ``score`` and boolean label ``y``.
Confusion counts at many thresholds come from one histogram of how many
thresholds each score passes (one aggregation, then small per-organization
tables), never from one pass per threshold. Ranking metrics are exact:
counts per distinct score with score-band bucketed running totals.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnscope.functions.columns import ratio
from returnscope.operators.windows import running_totals
from returnscope.schema import ORG

SWEEP_THRESHOLDS = (0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8)
# Candidate decision thresholds: 0.05 + 0.005 k for k = 0..180, rounded to 3 decimals.
CANDIDATE_THRESHOLDS = tuple(round(0.05 + 0.005 * k, 3) for k in range(181))
MIN_PRECISION = 0.70
MIN_RECALL = 0.70
BOOTSTRAP_RESAMPLES = 1000


def as_threshold(threshold) -> F.Column:
    """A fixed threshold or a per-row threshold column."""
    return threshold if isinstance(threshold, F.Column) else F.lit(float(threshold))


def confusion_counts(scored: DataFrame, threshold, keys: Sequence[str] = (ORG,)) -> DataFrame:
    """tp, fp, tn, fn and n per key at ``score >= threshold``."""
    pred = F.col("score") >= as_threshold(threshold)
    y = F.col("y")
    return scored.groupBy(*keys).agg(
        F.count_if(pred & y).cast("bigint").alias("tp"),
        F.count_if(pred & ~y).cast("bigint").alias("fp"),
        F.count_if(~pred & ~y).cast("bigint").alias("tn"),
        F.count_if(~pred & y).cast("bigint").alias("fn"),
        F.count(F.lit(1)).cast("bigint").alias("n"),
    )


def metric_columns(include_rates: bool = False) -> list:
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    precision = ratio(tp, tp + fp)
    recall = ratio(tp, tp + fn)
    f1 = (
        F.when(precision.isNull() | recall.isNull(), F.lit(None).cast("double"))
        .when(precision + recall == 0, F.lit(0.0))
        .otherwise(F.lit(2.0) * precision * recall / (precision + recall))
    )
    cols = [precision.alias("precision"), recall.alias("recall"), f1.alias("f1")]
    if include_rates:
        cols += [ratio(fp, fp + tn).alias("fpr"), ratio(fn, fn + tp).alias("fnr")]
    return cols


def classification_metrics(confusion: DataFrame, threshold) -> DataFrame:
    """Precision, recall, F1, FPR, FNR with NULL (and a false flag) when undefined.
    ``threshold`` is a number or the name of a threshold column."""
    m = confusion.select("*", *metric_columns(include_rates=True))
    t = F.col(threshold) if isinstance(threshold, str) else F.lit(float(threshold))
    return m.select(
        ORG,
        t.cast("double").alias("threshold"),
        "precision", "recall", "f1", "fpr", "fnr",
        F.col("precision").isNotNull().alias("precision_defined"),
        F.col("recall").isNotNull().alias("recall_defined"),
        F.col("fpr").isNotNull().alias("fpr_defined"),
        F.col("fnr").isNotNull().alias("fnr_defined"),
        (F.col("tp") + F.col("fn")).cast("bigint").alias("n_positive"),
        (F.col("fp") + F.col("tn")).cast("bigint").alias("n_negative"),
    )


def confusion_at_thresholds(scored: DataFrame, thresholds: Sequence[float], keys: Sequence[str] = (ORG,)) -> DataFrame:
    """tp, fp, tn, fn per key and threshold (``score >= threshold``).

    Each row is counted once, by the number m of (ascending) thresholds its
    score reaches; the histogram has at most len(thresholds) + 1 rows per key
    and is expanded to thresholds 0..m-1 afterwards.
    """
    keys = list(keys)
    ordered = sorted(float(t) for t in thresholds)
    arr = F.array(*[F.lit(t) for t in ordered])
    passed = F.size(F.filter(arr, lambda t: F.col("score") >= t))
    hist = scored.groupBy(*keys, passed.alias("__m")).agg(
        F.count_if(F.col("y")).cast("bigint").alias("__pos"),
        F.count_if(~F.col("y")).cast("bigint").alias("__neg"),
    )
    totals = hist.groupBy(*keys).agg(F.sum("__pos").alias("__P"), F.sum("__neg").alias("__N"))
    spread = hist.filter(F.col("__m") > 0).select(
        *keys, F.explode(F.sequence(F.lit(0), F.col("__m") - 1)).alias("__i"), "__pos", "__neg"
    )
    predicted = spread.groupBy(*keys, "__i").agg(F.sum("__pos").alias("tp"), F.sum("__neg").alias("fp"))
    spark = scored.sparkSession
    grid = spark.createDataFrame([(i, t) for i, t in enumerate(ordered)], "__i int, threshold double")
    full = totals.crossJoin(F.broadcast(grid))
    out = full.join(predicted, [*keys, "__i"], "left").select(
        *keys,
        "threshold",
        F.coalesce("tp", F.lit(0)).cast("bigint").alias("tp"),
        F.coalesce("fp", F.lit(0)).cast("bigint").alias("fp"),
        "__P",
        "__N",
    )
    return out.select(
        *keys,
        "threshold",
        "tp",
        "fp",
        (F.col("__N") - F.col("fp")).cast("bigint").alias("tn"),
        (F.col("__P") - F.col("tp")).cast("bigint").alias("fn"),
    )


def threshold_sweep(scored: DataFrame, thresholds: Sequence[float] = SWEEP_THRESHOLDS) -> DataFrame:
    counts = confusion_at_thresholds(scored, thresholds)
    return counts.select(ORG, "threshold", "tp", "fp", "tn", "fn", *metric_columns())


def decision_threshold_selection(
    scored: DataFrame,
    thresholds: Sequence[float] = CANDIDATE_THRESHOLDS,
    min_precision: float = MIN_PRECISION,
    min_recall: float = MIN_RECALL,
) -> DataFrame:
    """Pick one threshold per organization on validation rows: among candidates
    meeting both floors (or all, if none does) the largest F1, then the largest
    precision + recall, then the closest to 0.5, then the smaller."""
    from pyspark.sql import Window

    counts = confusion_at_thresholds(scored, thresholds)
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    precision = F.coalesce(ratio(tp, tp + fp), F.lit(0.0))
    recall = F.coalesce(ratio(tp, tp + fn), F.lit(0.0))
    m = counts.select("*", precision.alias("precision"), recall.alias("recall"))
    m = m.withColumn(
        "f1",
        F.when(F.col("precision") + F.col("recall") == 0, F.lit(0.0)).otherwise(
            F.lit(2.0) * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))
        ),
    ).withColumn("feasible", (F.col("precision") >= min_precision) & (F.col("recall") >= min_recall))
    # At most len(thresholds) rows per organization: a per-organization window is small.
    any_feasible = F.max(F.col("feasible").cast("int")).over(Window.partitionBy(ORG)) == 1
    pool = m.withColumn("__any", any_feasible).filter(F.col("feasible") | ~F.col("__any"))
    order = Window.partitionBy(ORG).orderBy(
        F.col("f1").desc(),
        (F.col("precision") + F.col("recall")).desc(),
        F.round(F.abs(F.col("threshold") - F.lit(0.5)), 9).asc(),  # 0.3 and 0.7 are equally far
        F.col("threshold").asc(),
    )
    best = pool.withColumn("__r", F.row_number().over(order)).filter(F.col("__r") == 1)
    return best.select(ORG, "threshold", "precision", "recall", "f1", "tp", "fp", "fn", "tn", "feasible")


def ranking_metrics(scored: DataFrame, keys: Sequence[str] = (ORG,), bands: int = 1024) -> DataFrame:
    """Exact ROC AUC (ties count one half) and average precision per key.

    Both are NULL unless both classes occur.
    """
    keys = list(keys)
    per_score = scored.groupBy(*keys, "score").agg(
        F.count_if(F.col("y")).cast("bigint").alias("pos"),
        F.count_if(~F.col("y")).cast("bigint").alias("neg"),
    )
    band = F.floor(F.greatest(F.least(F.col("score"), F.lit(1e12)), F.lit(-1e12)) * bands).cast("bigint")
    up = running_totals(per_score.withColumn("__band", band), keys, "__band", [F.col("score")], ["neg"], prefix="below_")
    down = running_totals(
        up.withColumn("__band_desc", -F.col("__band")).withColumn("all", F.col("pos") + F.col("neg")),
        keys, "__band_desc", [F.col("score").desc()], ["pos", "all"], inclusive=True, prefix="atleast_",
    )
    agg = down.groupBy(*keys).agg(
        F.sum(F.col("pos") + F.col("neg")).cast("bigint").alias("n"),
        F.sum("pos").cast("bigint").alias("n_pos"),
        F.sum(F.col("pos").cast("double") * (F.col("below_neg") + F.lit(0.5) * F.col("neg"))).alias("__auc_num"),
        F.sum(F.col("pos").cast("double") * F.col("atleast_pos") / F.col("atleast_all")).alias("__ap_num"),
    )
    n_neg = F.col("n") - F.col("n_pos")
    both = (F.col("n_pos") > 0) & (n_neg > 0)
    return agg.select(
        *keys,
        "n",
        "n_pos",
        F.when(both, F.col("__auc_num") / (F.col("n_pos").cast("double") * n_neg)).alias("roc_auc"),
        F.when(both, F.col("__ap_num") / F.col("n_pos")).alias("average_precision"),
    )


def _seed_for(key: str, seed: int) -> int:
    return int.from_bytes(hashlib.sha256(f"{seed}:{key}".encode()).digest()[:8], "little")


def _interval(values: np.ndarray) -> tuple[float | None, float | None]:
    values = values[~np.isnan(values)]
    if values.size == 0:
        return None, None
    low, high = np.percentile(values, [2.5, 97.5])
    return float(low), float(high)


def bootstrap_precision_recall(confusion: DataFrame, key: str = ORG, resamples: int = BOOTSTRAP_RESAMPLES, seed: int = 42) -> DataFrame:
    """95% bootstrap intervals of precision and recall from confusion counts.

    Resampling n rows with replacement changes a confusion matrix only
    through how many rows of each cell are drawn, which is a multinomial draw
    of n over the four cell shares. Spark counts the cells; each key then
    needs only ``resamples`` multinomial draws of four numbers, so the row
    data is never gathered into one task.
    """
    key_type = confusion.schema[key].dataType.simpleString()
    schema = f"{key} {key_type}, precision_low double, precision_high double, recall_low double, recall_high double"

    def draw(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for row in pdf.itertuples(index=False):
            k = getattr(row, key)
            counts = np.array([row.tp, row.fp, row.fn, row.tn], dtype="int64")
            n = int(counts.sum())
            if n == 0:
                out.append((k, None, None, None, None))
                continue
            rng = np.random.default_rng(_seed_for(str(k), seed))
            draws = rng.multinomial(n, counts / n, size=resamples)
            tp, fp, fn = draws[:, 0].astype(float), draws[:, 1].astype(float), draws[:, 2].astype(float)
            with np.errstate(invalid="ignore", divide="ignore"):
                precision = np.where(tp + fp > 0, tp / (tp + fp), np.nan)
                recall = np.where(tp + fn > 0, tp / (tp + fn), np.nan)
            out.append((k, *_interval(precision), *_interval(recall)))
        return pd.DataFrame(out, columns=[key, "precision_low", "precision_high", "recall_low", "recall_high"])

    return confusion.select(key, "tp", "fp", "fn", "tn").groupBy(key).applyInPandas(draw, schema)


def financial_exposure(scored: DataFrame, threshold) -> DataFrame:
    """Money at stake per organization: amounts of predicted, actual, false
    alarm and missed returns (exact decimal sums rounded to cents)."""
    pred = F.col("score") >= as_threshold(threshold)
    y = F.col("y")
    amt = F.coalesce(F.col("amount"), F.lit(0.0)).cast("decimal(32,6)")

    def money(cond):
        return F.round(F.coalesce(F.sum(F.when(cond, amt)), F.lit(0)), 2).cast("double")

    agg = scored.groupBy(ORG).agg(
        money(pred).alias("predicted_return_exposure"),
        money(y).alias("observed_return_value"),
        money(pred & ~y).alias("false_positive_exposure"),
        money(~pred & y).alias("false_negative_exposure"),
        F.count_if(pred).cast("bigint").alias("n_high_risk_orders"),
        F.count(F.lit(1)).cast("bigint").alias("n_total_orders"),
    )
    return agg.withColumn(
        "pct_orders_high_risk",
        F.round(F.coalesce(ratio("n_high_risk_orders", "n_total_orders"), F.lit(0.0)), 4),
    )
