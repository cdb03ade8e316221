"""Reading the landed tables of a data folder."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under folder ``root``.

    Times in the landed tables are UTC wall-clock values. The session time
    zone is pinned to UTC and wall-clock columns are read as TIMESTAMP
    instants, so that timestamp arithmetic on them is exact and every result
    carries one timestamp type.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return as_instants(spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet"))


def as_instants(df: DataFrame) -> DataFrame:
    """Read UTC wall-clock (TIMESTAMP_NTZ) columns as TIMESTAMP instants."""
    return df.select(
        *[
            F.col(f.name).cast("timestamp").alias(f.name) if isinstance(f.dataType, T.TimestampNTZType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def order_lines(spark: SparkSession, root: str, table: str | Sequence[str] = "order_lines") -> DataFrame:
    """Canonical order lines from ``table``, or the rows of several tables together."""
    names = [table] if isinstance(table, str) else table
    return reduce(DataFrame.unionByName, [read_table(spark, root, name) for name in names])
