"""Skew-resistant running totals, ranks and top-k.

A window ``PARTITION BY key ORDER BY ts`` sorts every row of a key in one
task. Keys here are tenants, categories or a hot product, so one key can hold
a third of all rows. These helpers split each key into coarse buckets
(an hour, a day, a score band): totals of earlier buckets come from a small
per-bucket table with its own cumulative window, and only the rows of one
bucket are sorted together. The result equals the plain window exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from returnscope.functions.columns import col_or_name


def _sentinel(dtype: T.DataType):
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return F.lit("1970-01-01 00:00:00").cast(dtype)
    return F.lit(0).cast(dtype)


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    bucket: str,
    order: Sequence,
    measures: Sequence[str],
    *,
    inclusive: bool = False,
    prefix: str = "cum_",
) -> DataFrame:
    """Add ``cum_<m>``: sum of ``m`` over earlier rows of the same key.

    Rows are ordered by ``bucket`` and then ``order`` (ROWS semantics: ties in
    ``order`` are broken by the order the window sees, so give a total order
    when ties matter). ``bucket`` must be non-decreasing along that order.
    With ``inclusive`` the row itself is included. NULL keys form a group.

    Keys are replaced by non-null (value, is-null) pairs, so the window, the
    per-bucket aggregate and the join back share one plain equi-key: the
    large side keeps the window's partitioning and only the small per-bucket
    table moves.
    """
    keys = list(keys)
    surrogate = []
    work = df
    for i, k in enumerate(keys):
        dtype = df.schema[k].dataType
        if df.schema[k].nullable:
            work = work.withColumn(f"__kv{i}", F.coalesce(F.col(k), _sentinel(dtype))).withColumn(f"__kn{i}", F.col(k).isNull())
            surrogate += [f"__kv{i}", f"__kn{i}"]
        else:
            surrogate.append(k)
    part = [*surrogate, bucket]
    upper = 0 if inclusive else -1
    w_in = Window.partitionBy(*part).orderBy(*[col_or_name(o) for o in order]).rowsBetween(Window.unboundedPreceding, upper)
    within = work.select(
        "*",
        *[F.coalesce(F.sum(m).over(w_in), F.lit(0).cast(df.schema[m].dataType)).alias(f"__in_{m}") for m in measures],
    )
    per_bucket = work.groupBy(*part).agg(*[F.sum(m).alias(f"__b_{m}") for m in measures])
    w_b = Window.partitionBy(*surrogate).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    earlier = per_bucket.select(
        *part,
        *[F.coalesce(F.sum(f"__b_{m}").over(w_b), F.lit(0).cast(df.schema[m].dataType)).alias(f"__p_{m}") for m in measures],
    )
    joined = within.join(earlier, part, "left")
    return joined.select(
        *df.columns,
        *[(F.col(f"__in_{m}") + F.coalesce(F.col(f"__p_{m}"), F.lit(0))).alias(f"{prefix}{m}") for m in measures],
    )


def dense_position(
    df: DataFrame,
    keys: Sequence[str],
    bucket: str,
    order: Sequence,
    *,
    name: str = "position",
) -> DataFrame:
    """1-based row position within each key in (bucket, order) order, without
    a single-partition sort per key."""
    with_one = df.withColumn("__one", F.lit(1).cast("bigint"))
    ranked = running_totals(with_one, keys, bucket, order, ["__one"], inclusive=True, prefix="__pos")
    return ranked.withColumnRenamed("__pos__one", name).drop("__one")


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    k: int,
    *,
    salt_from: Sequence[str] | None = None,
    salt_buckets: int = 64,
    rank_name: str = "rank",
) -> DataFrame:
    """Exact first ``k`` rows per key under ``order``, salted in two stages.

    Stage one ranks within (key, salt) so that a hot key is sorted by many
    tasks; the global top k is contained in the union of the per-salt top k.
    ``order`` must be a total order for a deterministic result.
    """
    keys = list(keys)
    salt_cols = list(salt_from) if salt_from else [c for c in df.columns if c not in keys]
    salted = df.withColumn("__salt", F.pmod(F.xxhash64(*salt_cols), F.lit(salt_buckets)))
    w1 = Window.partitionBy(*keys, "__salt").orderBy(*order)
    stage1 = salted.withColumn("__r1", F.row_number().over(w1)).filter(F.col("__r1") <= k)
    w2 = Window.partitionBy(*keys).orderBy(*order)
    stage2 = stage1.withColumn(rank_name, F.row_number().over(w2)).filter(F.col(rank_name) <= k)
    return stage2.drop("__salt", "__r1")
