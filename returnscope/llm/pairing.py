"""Comparing all rows that share a cell, in tasks of bounded size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnscope.llm.storage import stored

#: Columns that name a task, and the part of the cell a row belongs to.
TASK = ("part_a", "part_b")


def bounded_tasks(members: DataFrame, cell: Sequence[str], spread_by: str, rows: int) -> DataFrame:
    """Split each cell so that any two of its rows meet in a task of about ``2 * rows`` rows.

    A cell of more than ``rows`` members is dealt into parts, and every pair of
    parts becomes a task (``part_a <= part_b``). ``part`` says where a row itself
    belongs: in a task of two parts only rows of different parts are to be
    compared, the task of one part compares the rest. ``cell`` columns are never null.
    """
    large = stored(members.groupBy(*cell).count().where(F.col("count") > rows), "large-cells")
    parts = F.coalesce(F.ceil(F.col("count") / rows), F.lit(1)).cast("int")
    return (
        members.join(large, list(cell), "left")
        .withColumn("parts", parts)
        .withColumn("part", F.pmod(F.xxhash64(spread_by, F.lit("part")), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("part_a", F.least("part", "other"))
        .withColumn("part_b", F.greatest("part", "other"))
        .drop("count", "parts", "other")
    )
