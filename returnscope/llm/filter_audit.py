"""How text filters work together: what each removes in every order they could run in.

A text either fails or passes each of five filters, so its part and the set of filters it fails
say all about it. Texts are counted by that set once; each of the at most 32 sets of a part is then folded across
all 120 orders, and the folds are added up element by element.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTERS = "ABCDE"
WHITE = r"[\x20\x09-\x0D]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MEASURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def own_failures(text: Column) -> Column:
    """Bits 0 to 3 for the filters A to D, which look at one text alone."""
    words = F.array_remove(F.split(text, WHITE), "")
    n = F.size(words)
    capitals = F.length(text) - F.length(F.translate(text, CAPITALS, ""))
    fails = (n < 200, 100 * F.size(F.array_distinct(words)) < 50 * n, 100 * capitals > 3 * F.length(text), text.rlike(r"[#$%&*|]"))
    return sum((F.when(f, F.lit(1 << k)).otherwise(F.lit(0)) for k, f in enumerate(fails)), F.lit(0))


def failure_sets(documents: DataFrame, labels: DataFrame, id_col: str, text_col: str, part_col: str) -> DataFrame:
    """``part``, ``mask`` (one bit a failed filter) and how many documents it covers: all, of good quality, toxic.

    Filter E fails a text that is equal to one with a smaller id. Rows without an id are never equal in that sense and have no label.
    Null texts are empty, null parts are the empty string; a repeated label row counts once.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    marks = labels.groupBy(F.col(id_col).alias("id")).agg(
        F.coalesce(F.bool_or(F.col("quality") == 1), F.lit(False)).alias("good"), F.coalesce(F.bool_or(F.col("toxic") == 1), F.lit(False)).alias("toxic")
    )
    rows = documents.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        own_failures(text).alias("mask"),
    ).join(marks, "id", "left")
    kind = ["digest", "part", "mask", F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic")]
    # Rows of one id first, then the first id of each kind of row with that text: a text has few kinds, however many copies.
    by_id = rows.groupBy("id", *kind).agg(F.count(F.lit(1)).alias("n"))
    kinds = by_id.groupBy("digest", "part", "mask", "good", "toxic").agg(
        F.sum("n").alias("n"),
        F.min(F.when(F.col("id").isNotNull(), F.struct("id", "n"))).alias("first"),
        F.sum(F.when(F.col("id").isNull(), F.col("n")).otherwise(0)).alias("unnamed"),
    )
    texts = kinds.groupBy("digest").agg(F.min("first.id").alias("smallest"), F.collect_list(F.struct("part", "mask", "good", "toxic", "n", "first", "unnamed")).alias("k"))
    each = texts.select("smallest", F.explode("k").alias("k")).select("smallest", "k.*")
    original = F.col("unnamed") + F.when(F.col("first.id") == F.col("smallest"), F.col("first.n")).otherwise(0)
    split = each.select(
        "part",
        F.explode(
            F.array(
                F.struct(F.col("mask"), original.alias("n"), "good", "toxic"),
                F.struct((F.col("mask") + 16).alias("mask"), (F.col("n") - original).alias("n"), "good", "toxic"),
            )
        ).alias("s"),
    ).select("part", "s.*")
    count = lambda c, name: F.sum(F.when(c, F.col("n")).otherwise(0)).alias(name)
    return split.groupBy("part", "mask").agg(F.sum("n").alias("n"), count(F.col("good"), "good"), count(F.col("toxic"), "toxic"))


def _folded(orders: Column) -> Column:
    """One set's counts at each step of each order: 600 structs, orders and steps in a row."""
    zero = F.lit(0).cast("bigint")

    def step(state: Column, filter_at: Column) -> Column:
        hit, alive = F.getbit("mask", filter_at) == 1, state["alive"]
        here = alive & hit
        counts = F.struct(
            F.when(alive & ~hit, F.col("n")).otherwise(zero).alias("kept"),
            F.when(here, F.col("n")).otherwise(zero).alias("removed"),
            F.when(~alive & hit, F.col("n")).otherwise(zero).alias("redundant"),
            F.when(hit & (F.bit_count("mask") == 1), F.col("n")).otherwise(zero).alias("unique_fails"),
            F.when(here, F.col("good")).otherwise(zero).alias("good_lost"),
            F.when(here, F.col("toxic")).otherwise(zero).alias("toxic_lost"),
        )
        return F.struct((alive & ~hit).alias("alive"), F.concat(state["steps"], F.array(counts)).alias("steps"))

    empty = F.array().cast(f"array<struct<{','.join(f'{m}:bigint' for m in MEASURES)}>>")
    start = F.struct(F.lit(True).alias("alive"), empty.alias("steps"))
    return F.flatten(F.transform(orders, lambda order: F.aggregate(order, start, step, lambda s: s["steps"])))


def filter_orders(documents: DataFrame, labels: DataFrame, id_col: str, text_col: str, part_col: str) -> DataFrame:
    """One row for each part, order of the filters and step, zeros included.

    ``kept``: documents left after the step; ``removed``: those it removes, of which ``good_lost`` are of good
    quality and ``toxic_lost`` toxic; ``redundant``: those that fail its filter but went earlier;
    ``unique_fails``: those that fail no other filter; ``shapley``: what its filter removes, over all orders.
    An empty table gives no rows.
    """
    named = ["".join(p) for p in permutations(FILTERS)]
    orders = F.array(*[F.array(*[F.lit(FILTERS.index(f)) for f in order]) for order in named])
    sets = failure_sets(documents, labels, id_col, text_col, part_col).withColumn("steps", _folded(orders))
    added = lambda a, b: F.struct(*[(a[m] + b[m]).alias(m) for m in MEASURES])
    total = F.aggregate(F.slice("all", 2, 31), F.col("all")[0], lambda so_far, one: F.zip_with(so_far, one, added))
    parts = sets.groupBy("part").agg(F.collect_list("steps").alias("all")).select("part", total.alias("steps"))
    filters = F.array(*[F.lit(f) for order in named for f in order])
    removed = lambda f: F.aggregate(
        F.zip_with("steps", filters, lambda s, of: F.when(of == f, s["removed"]).otherwise(0)), F.lit(0).cast("bigint"), lambda a, b: a + b
    )
    shares = parts.withColumn("shares", F.array(*[removed(f) for f in FILTERS]))
    at = F.col("at")
    order, place = F.array(*[F.lit(o) for o in named])[F.floor(at / 5).cast("int")], (at % 5 + 1).cast("int")
    listed = shares.select("part", "shares", F.posexplode("steps").alias("at", "s"))
    return listed.select(
        "part", order.alias("filter_order"), place.alias("step"), "s.*",
        F.col("shares")[F.instr(F.lit(FILTERS), F.substring(order, place, F.lit(1))) - 1].alias("shapley"),
    )
