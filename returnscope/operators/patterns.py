"""What returns look like: how late they come, which words go with them, and how likely a score makes them."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from returnscope.functions.columns import elapsed_days, join_null_safe
from returnscope.functions.stats import relative_risk, wilson_interval
from returnscope.operators.diagnosis import MIN_SEGMENT_SIZE, PRACTICAL_RELATIVE_RISK, Z_95
from returnscope.operators.quality import DEFAULT_AS_OF
from returnscope.schema import ORG

#: A letter with the letters and combining marks after it.
WORD = r"(\p{L}[\p{L}\p{M}]*)"
BANDS = 1024


def return_delay_curve(orders: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Share of orders that came back by each day after purchase, with open orders counted as long as they were watched.

    This is the Kaplan-Meier estimate. Returns without a date on or after the order's are left out.
    """
    now = F.lit(as_of).cast("timestamp")
    dated = orders.where(F.col("order_date") <= now)
    back = F.coalesce("return_event", F.lit(False))
    dated = dated.where(~back | (F.col("return_date") >= F.col("order_date")))
    returned = back & (F.col("return_date") <= now)
    watched = dated.select(ORG, returned.alias("returned"), elapsed_days(F.when(returned, F.col("return_date")).otherwise(now), F.col("order_date")).alias("delay_days"))
    days = watched.groupBy(ORG, "delay_days").agg(F.count_if("returned").alias("n_returns"), F.count(F.lit(1)).alias("n"))
    # At most one row a day and organization from here on.
    later = Window.partitionBy(ORG).orderBy(F.desc("delay_days"))
    earlier = Window.partitionBy(ORG).orderBy("delay_days")
    at_risk = days.withColumn("n_at_risk", F.sum("n").over(later)).where("n_returns > 0")
    left = F.product(1 - F.col("n_returns") / F.col("n_at_risk")).over(earlier)
    return at_risk.select(ORG, F.col("delay_days").cast("bigint").alias("delay_days"), "n_at_risk", "n_returns", (1 - left).alias("returned_share"))


def return_review_words(lines: DataFrame, supervised: DataFrame, min_orders: int = MIN_SEGMENT_SIZE) -> DataFrame:
    """Words of reviews with the return rate of the orders that have them, against the organization's other reviewed orders.

    ``lines`` gives the texts, ``supervised`` the final outcome of each order. Each order counts a word once.
    """
    words = F.array_distinct(F.transform(F.regexp_extract_all("review_text", F.lit(WORD), 1), F.lower))
    said = lines.select(ORG, "order_id", F.explode(words).alias("word")).distinct()
    known = supervised.where("return_event is not null").select(ORG, "order_id", "return_event")
    reviewed = join_null_safe(known, said.select(ORG, "order_id").distinct(), [ORG, "order_id"])
    totals = reviewed.groupBy(ORG).agg(F.count(F.lit(1)).alias("n"), F.count_if("return_event").alias("r"))
    counts = join_null_safe(said, known, [ORG, "order_id"]).groupBy(ORG, "word").agg(
        F.count(F.lit(1)).alias("n_orders"), F.count_if("return_event").alias("n_returned")
    )
    frequent = counts.where(F.col("n_orders") >= min_orders).join(totals, ORG).where("n > n_orders")
    rate = F.col("n_returned") / F.col("n_orders")
    found = frequent.withColumn("baseline_return_rate", (F.col("r") - F.col("n_returned")) / (F.col("n") - F.col("n_orders")))
    found = found.withColumns({"ci_low": wilson_interval(rate, "n_orders", Z_95)[0], "relative_risk": relative_risk(rate, "baseline_return_rate")})
    return found.select(
        ORG, "word", "n_orders", "n_returned", "baseline_return_rate", "ci_low", "relative_risk",
        (F.col("ci_low") > F.col("baseline_return_rate")).alias("statistically_supported"),
        (F.col("relative_risk") >= PRACTICAL_RELATIVE_RISK).alias("practically_significant"),
    )


def _pooled(rows: pd.DataFrame) -> pd.DataFrame:
    """Merge neighbours in score order until the return rate rises from each to the next."""
    rows = rows.sort_values("score", ignore_index=True)
    blocks: list[list] = []
    for score, n, returned in zip(rows["score"], rows["n"].tolist(), rows["returned"].tolist(), strict=True):
        while blocks and blocks[-1][2] * n >= returned * blocks[-1][1]:
            score, before, before_returned = blocks.pop()
            n, returned = n + before, returned + before_returned
        blocks.append([score, n, returned])
    out = pd.DataFrame(blocks, columns=["score", "n", "returned"])
    return out.assign(**{c: rows[c].iloc[0] for c in rows.columns if c not in out.columns})[rows.columns]


def fit_calibration(scored: DataFrame) -> DataFrame:
    """Each organization's return probability as a rising step function of the score: ``score`` (where a step begins) and ``probability``.

    This is the isotonic regression with least squares. Bands of scores are pooled by many tasks first, which leaves
    few steps to pool for the whole organization and does not change the result.
    """
    equal = scored.where("score is not null and y is not null").groupBy(ORG, "score").agg(F.count(F.lit(1)).alias("n"), F.count_if("y").alias("returned"))
    schema = f"{ORG} string, score double, n bigint, returned bigint"
    banded = equal.withColumn("band", F.floor(F.col("score") * BANDS)).groupBy(ORG, "band").applyInPandas(_pooled, f"{schema}, band bigint")
    steps = banded.drop("band").groupBy(ORG).applyInPandas(_pooled, schema)
    return steps.select(ORG, "score", (F.col("returned") / F.col("n")).alias("probability"))


def calibrated(scored: DataFrame, calibration: DataFrame) -> DataFrame:
    """Add ``probability`` to rows with a ``score``. Scores below all steps get the first one's; organizations without steps are left out."""
    steps = calibration.groupBy(F.col(ORG).alias("__org")).agg(F.array_sort(F.collect_list(F.struct("score", "probability"))).alias("__steps"))
    joined = scored.join(F.broadcast(steps), F.col(ORG) == F.col("__org"))
    below = F.filter("__steps", lambda s: s["score"] <= F.col("score"))
    step = F.coalesce(F.try_element_at(below, F.lit(-1)), F.col("__steps")[0])
    return joined.select(*scored.columns, step["probability"].alias("probability"))
