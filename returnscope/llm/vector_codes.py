"""Vectors as short codes: one of up to 256 codebook entries for each part of a vector.

Components become whole numbers, so all distances and means are exact and do not depend on
how the rows are spread. The entries nearest to all distinct parts are found in a lexicographic trie:
a depth-first walk adds one squared difference to every entry for each branch, and parts
that begin alike share the distances of their common beginning.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnscope.llm.storage import stored

#: Larger scaled components could overflow 64-bit distances.
LARGEST = 1 << 26
#: Branches of a trie level that are extended together. Memory stays below depth * BRANCHES * entries numbers.
BRANCHES = 512


def whole_components(vector: Column, scale: int) -> Column:
    """Components as ``floor(scale * x)``; null for null vectors and vectors with a component that is null, not finite or beyond the range."""
    sound = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False)))  # false for NaN, the greatest number
    return F.when(sound, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int")))


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry (the first of equally near ones) and squared distance of each of the distinct, sorted ``parts``."""
    n, width = parts.shape
    reach = int(max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0)))
    kind = np.int32 if width * (2 * reach) ** 2 < 1 << 31 else np.int64
    parts, entries = parts.astype(kind), entries.astype(kind)
    code, distance = np.empty(n, np.int64), np.empty(n, np.int64)
    # A level's branches start where a part differs from the one before within its first components.
    differs = np.ones((n, width), bool)
    differs[1:] = np.logical_or.accumulate(parts[1:] != parts[:-1], axis=1)
    # Each item: the next component, branches that begin alike up to there, and where each finds the distances so far.
    walk = [(0, np.array([0]), np.array([n]), np.array([0]), np.zeros((1, len(entries)), kind))] if n else []
    while walk:
        level, starts, ends, parent, above = walk.pop()
        so_far = above[parent]
        if level:
            step = parts[starts, level - 1][:, None] - entries[:, level - 1]
            so_far += step * step
        if level == width:
            code[starts] = so_far.argmin(axis=1)
            distance[starts] = so_far[np.arange(len(starts)), code[starts]]
            continue
        children = starts[0] + np.flatnonzero(differs[starts[0] : ends[-1], level])
        until, parent = np.append(children[1:], ends[-1]), np.searchsorted(starts, children, side="right") - 1
        for at in reversed(range(0, len(children), BRANCHES)):
            some = slice(at, at + BRANCHES)
            walk.append((level + 1, children[some], until[some], parent[some], so_far))
    return code, distance


def _encoded(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like ``nearest_entries`` for parts in any order, repeats included."""
    distinct, back = np.unique(parts, axis=0, return_inverse=True)
    code, distance = nearest_entries(distinct, entries)
    return code[back.ravel()], distance[back.ravel()]


def _refined(parts: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """Every entry replaced by the rounded-down mean of the parts nearest to it; unused entries stay."""
    shared = parts.sparkSession.sparkContext.broadcast(books)

    def sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        books = shared.value
        total = [np.zeros(b.shape, np.int64) for b in books]
        count = [np.zeros(len(b), np.int64) for b in books]
        for frame in frames:
            for place, rows in frame.groupby("place"):
                values, n = np.stack(rows["part"].to_list()), rows["n"].to_numpy()
                order = np.lexsort(values.T[::-1])
                code, _ = nearest_entries(values[order], books[place])
                np.add.at(total[place], code, values[order].astype(np.int64) * n[order][:, None])
                np.add.at(count[place], code, n[order])
        for place, (t, n) in enumerate(zip(total, count, strict=True)):
            used = np.flatnonzero(n)
            if len(used):  # Arrow cannot tell the type of an empty column of arrays
                yield pd.DataFrame({"place": place, "entry": used, "n": n[used], "total": list(t[used])})

    found = parts.mapInPandas(sums, "place int, entry int, n bigint, total array<bigint>")
    width = books[0].shape[1]
    means = found.groupBy("place", "entry").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.col("total")[k]) for k in range(width)]).alias("total")
    )
    books = [b.copy() for b in books]
    for row in means.collect():  # at most one row an entry
        books[row.place][row.entry] = [t // row.n for t in row.total]
    return books


def vector_codes(
    vectors: DataFrame, id_col: str, vector_col: str, label_col: str, *, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024
) -> DataFrame:
    """``id_col``, ``code``, ``error``, ``label_error`` and ``codebooks_sha256`` of every vector.

    The codebooks start as the parts of the ``entries`` smallest ids and are refined ``rounds`` times
    over all vectors. ``code`` has two hexadecimal digits a part, ``error`` is the squared distance in
    scaled units, and ``label_error`` its sum over rows with an equal label, nulls together.

    Vectors that are null or empty, have a component that is null or not finite (or beyond ``LARGEST / scale``), or
    have another length than most are left out. Repeated rows are all encoded.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), whole_components(F.col(vector_col), scale).alias("vector"))
    rows = stored(rows.where(F.size("vector") > 0), "whole-number-vectors")
    size = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if size is None:
        kind = vectors.schema[id_col].dataType.simpleString()
        return vectors.sparkSession.createDataFrame([], f"`{id_col}` {kind}, code string, error bigint, label_error bigint, codebooks_sha256 string")
    if size["size"] % parts:
        raise ValueError(f"vectors of {size['size']} components cannot be cut into {parts} equal parts")
    width, rows = size["size"] // parts, rows.where(F.size("vector") == size["size"])
    start = np.array([r.vector for r in rows.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()], np.int64)
    books = [start[:, k * width : (k + 1) * width] for k in range(parts)]

    cut = F.explode(F.array(*[F.struct(F.lit(k).alias("place"), F.slice("vector", k * width + 1, width).alias("part")) for k in range(parts)]))
    counted = rows.select(cut.alias("p")).groupBy("p.place", "p.part").agg(F.count(F.lit(1)).alias("n"))
    # Parts that begin alike are neighbours, so that each task walks a trie of its own.
    distinct = stored(counted.repartitionByRange("place", "part").sortWithinPartitions("place", "part"), "distinct-parts")
    for _ in range(rounds):
        books = _refined(distinct, books)
    listed = ",".join(str(x) for book in books for x in book.ravel().tolist())
    shared = vectors.sparkSession.sparkContext.broadcast(books)

    @F.pandas_udf("code string, error bigint")
    def encode(batch: pd.Series) -> pd.DataFrame:
        values = np.stack(batch.to_list()) if len(batch) else np.empty((0, parts * width), np.int64)
        found = [_encoded(values[:, k * width : (k + 1) * width], book) for k, book in enumerate(shared.value)]
        codes = np.stack([code for code, _ in found], axis=1).astype(np.uint8)
        return pd.DataFrame({"code": [c.tobytes().hex() for c in codes], "error": sum(distance for _, distance in found)})

    coded = stored(rows.select("id", "label", encode("vector").alias("c")).select("id", "label", "c.*"), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("own")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("own"))).select(
        F.col("id").alias(id_col), "code", "error", "label_error", F.lit(hashlib.sha256(listed.encode()).hexdigest()).alias("codebooks_sha256")
    )
