"""Statistical column expressions: Wilson interval, relative risk, z-test."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from returnscope.functions.columns import col_or_name


def wilson_interval(p, n, z: float = 1.96) -> tuple[Column, Column]:
    """Wilson score interval of a proportion, clamped to [0, 1]; (0, 0) when n = 0."""
    p, n = col_or_name(p).cast("double"), col_or_name(n).cast("double")
    z2 = z * z
    denom = F.lit(1.0) + F.lit(z2) / n
    centre = (p + F.lit(z2) / (F.lit(2.0) * n)) / denom
    margin = F.lit(z) * F.sqrt(p * (F.lit(1.0) - p) / n + F.lit(z2) / (F.lit(4.0) * n * n)) / denom
    low = F.when(n > 0, F.greatest(F.lit(0.0), centre - margin)).otherwise(F.lit(0.0))
    high = F.when(n > 0, F.least(F.lit(1.0), centre + margin)).otherwise(F.lit(0.0))
    return low, high


def relative_risk(segment_rate, baseline_rate) -> Column:
    """segment rate / baseline rate, +Infinity when the baseline rate is 0."""
    s, b = col_or_name(segment_rate), col_or_name(baseline_rate)
    return F.when(b == 0, F.lit(float("inf"))).otherwise(s / b)


@pandas_udf(T.DoubleType())
def two_sided_normal_p(z: pd.Series) -> pd.Series:
    """Two-sided p-value 2(1 - Phi(|z|)) = erfc(|z| / sqrt 2), exact to double precision."""
    values = z.to_numpy(dtype="float64", na_value=np.nan)
    out = np.array([math.erfc(abs(v) / math.sqrt(2.0)) if not math.isnan(v) else np.nan for v in values])
    return pd.Series(out)


def two_proportion_z(x1, n1, x2, n2) -> tuple[Column, Column]:
    """Pooled two-proportion z statistic of rate1 - rate2 and its two-sided p-value.

    NULL z and p when a side is empty; z = 0, p = 1 when the pooled standard
    error is 0.
    """
    x1, n1, x2, n2 = (col_or_name(c).cast("double") for c in (x1, n1, x2, n2))
    empty = (n1 == 0) | (n2 == 0) | n1.isNull() | n2.isNull()
    pool = (x1 + x2) / (n1 + n2)
    se = F.sqrt(pool * (F.lit(1.0) - pool) * (F.lit(1.0) / n1 + F.lit(1.0) / n2))
    z = (
        F.when(empty, F.lit(None).cast("double"))
        .when(se == 0, F.lit(0.0))
        .otherwise((x1 / n1 - x2 / n2) / se)
    )
    p = (
        F.when(empty, F.lit(None).cast("double"))
        .when(se == 0, F.lit(1.0))
        .otherwise(two_sided_normal_p(z))
    )
    return z, p
