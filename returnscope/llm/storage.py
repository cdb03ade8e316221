"""Intermediate tables and files in the folder that all executors share."""

from __future__ import annotations

import re

from pyarrow import fs
from pyspark.sql import DataFrame

from returnscope.session import new_run_folder, store_root


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to a fresh shared folder and read it back.

    This cuts the lineage, so a lost executor never repeats the work before it,
    and lets Spark plan later joins by the table's real size.
    """
    folder = new_run_folder(frame.sparkSession, name)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def saved(frame: DataFrame) -> DataFrame:
    """A reliable checkpoint in the shared folder, removed with its last reference."""
    store_root(frame.sparkSession)
    return frame.checkpoint()


def open_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder or file and the path within it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", uri))
