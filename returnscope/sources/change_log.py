"""Keyed tables that several writers may change while others read them.

A table is a folder of batches. A batch is written under a hidden name and appears as a whole, by a
rename; it never changes afterwards. Readers take the latest row of each key from all batches. So a
reader sees a write completely or not at all, two writers lose nothing, and a batch that is
written again after a stop changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from returnscope.session import path_exists

BATCH = "batch"
TYPED_FOLDERS = "spark.sql.sources.partitionColumnTypeInference.enabled"


def _folder(spark: SparkSession, path: str):
    """The Hadoop file system and path object of a folder."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def batch_names(spark: SparkSession, table: str) -> set[str]:
    """Names of all batches that were ever added."""
    if not path_exists(spark, f"{table}/rows"):
        return set()
    files, root = _folder(spark, f"{table}/rows")
    names = [status.getPath().getName() for status in files.listStatus(root)]
    return {name.removeprefix(f"{BATCH}=") for name in names if name.startswith(f"{BATCH}=")}


def _publish(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a folder, unless the new name is taken: only one of several writers gets it."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    hidden, shown = (jvm.org.apache.hadoop.fs.Path(p) for p in (source, target))
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(hidden.getFileSystem(conf).getUri(), conf)
    options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        files.rename(hidden, shown, options)
    except Py4JJavaError:
        if path_exists(spark, target):
            return False
        raise
    return True


def add_batch(frame: DataFrame, table: str, name: str | None = None, partition_by: Sequence[str] = ()) -> bool:
    """Add rows to ``table`` as one batch. If a batch has the ``name`` already, it stays as it is and the result is False."""
    spark, name = frame.sparkSession, name or uuid.uuid4().hex
    target = f"{table}/rows/{BATCH}={name}"
    if path_exists(spark, target):
        return False
    hidden = f"{table}/rows/_{uuid.uuid4().hex}"
    frame.write.partitionBy(*partition_by).parquet(hidden)
    files, folder = _folder(spark, hidden)
    if all(status.getPath().getName().startswith(("_", ".")) for status in files.listStatus(folder)):
        # Without a row there is no partition either, so the columns are kept in an empty one.
        empty = "".join(f"/{c}=__HIVE_DEFAULT_PARTITION__" for c in partition_by)
        frame.limit(0).drop(*partition_by).write.mode("overwrite").parquet(hidden + empty)
    return _publish(spark, hidden, target)


def read_batches(spark: SparkSession, table: str) -> DataFrame | None:
    """All rows of the batches that count, or None for a table without any. Partition values are text."""
    names = batch_names(spark, table)
    if names and path_exists(spark, f"{table}/merged"):
        names -= {r.name for r in spark.read.parquet(f"{table}/merged").collect()}  # one short row a batch
    paths = [f"{table}/rows/{BATCH}={name}" for name in sorted(names)]
    if not paths:
        return None
    before = spark.conf.get(TYPED_FOLDERS)
    spark.conf.set(TYPED_FOLDERS, "false")  # ids of digits stay text
    try:
        return spark.read.option("basePath", f"{table}/rows").parquet(*paths).drop(BATCH)
    finally:
        spark.conf.set(TYPED_FOLDERS, before)


def latest(rows: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """The row with the greatest ``order`` of each key; combined within tasks first, however often a key was written."""
    rest = [c for c in rows.columns if c not in keys]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*rest), order).alias("__last")).select(*keys, "__last.*")


def merge_batches(spark: SparkSession, table: str, keys: Sequence[str], order: Column, partition_by: Sequence[str] = ()) -> None:
    """Write the current rows as one batch that stands for all present ones, to keep later reads short.

    The old files stay for readers that have begun with them. Rows that are seen twice for a moment change no result.
    """
    names, rows = batch_names(spark, table), read_batches(spark, table)
    if rows is None:
        return
    add_batch(latest(rows, keys, order), table, f"merged-{uuid.uuid4().hex}", partition_by)
    spark.createDataFrame([(name,) for name in sorted(names)], "name string").write.mode("append").parquet(f"{table}/merged")
