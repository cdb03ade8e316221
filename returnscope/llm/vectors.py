"""Near-duplicate embeddings by a subspace pigeonhole join.

Unit vectors with a cosine of at least ``c`` have a squared distance of at most
``2 * (1 - c)``. A fixed random rotation spreads that distance evenly, and the rotated
coordinates are cut into low-dimensional blocks. In at least one block the pair stays
within the block's share of the squared distance, so a range join in every block
finds all pairs; the union of its candidates is verified by the exact cosine.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnscope.llm.components import connected_components, local_roots
from returnscope.llm.pairing import TASK, bounded_tasks
from returnscope.llm.storage import saved, stored

BLOCKS = 4
#: Slack for rounding, far below any distance that matters.
SLACK = 1e-9


@lru_cache(maxsize=8)
def rotation(size: int) -> np.ndarray:
    """A fixed random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def _blocks(size: int) -> list[np.ndarray]:
    return np.array_split(np.arange(size), min(BLOCKS, size))


def _unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / largest
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def range_cells(vector: Column, distance: float) -> Column:
    """Per block the grid cell of a vector's first rotated coordinates; null for a vector that links with nothing."""

    @F.pandas_udf("array<int>")
    def of(vectors: pd.Series) -> pd.Series:
        out: list[np.ndarray | None] = [None] * len(vectors)
        rows = [(i, np.asarray(v, float)) for i, v in enumerate(vectors) if v is not None and len(v)]
        by_size: dict[int, list[int]] = {}
        for k, (_, v) in enumerate(rows):
            if np.isfinite(v).all() and v.any():
                by_size.setdefault(len(v), []).append(k)
        for size, chosen in by_size.items():
            turned = _unit(np.stack([rows[k][1] for k in chosen])) @ rotation(size)
            cells = np.stack([np.floor(turned[:, b[0]] / np.sqrt(distance * len(b) / size + SLACK)) for b in _blocks(size)], axis=1)
            for k, cell in zip(chosen, cells.astype(np.int32), strict=True):
                out[rows[k][0]] = cell
        return pd.Series(out)

    return of(vector)


def _linked(x: np.ndarray, turned: np.ndarray, i: np.ndarray, j: np.ndarray, block: int, distance: float, cosine: float):
    """Which candidate pairs are links first found in this block."""
    keep = np.zeros(len(i), bool)
    blocks = _blocks(x.shape[1])
    for at in range(0, len(i), 1 << 15):
        a, b = i[at : at + (1 << 15)], j[at : at + (1 << 15)]
        apart = (turned[a] - turned[b]) ** 2
        within = np.stack([apart[:, k].sum(axis=1) <= distance * len(k) / x.shape[1] + SLACK for k in blocks[: block + 1]])
        keep[at : at + len(a)] = within[block] & ~within[:block].any(axis=0) & ((x[a] * x[b]).sum(axis=1) >= cosine)
    return keep


def near_duplicate_vectors(
    vectors: DataFrame, id_col: str, vector_col: str, label_col: str, *, min_cosine: float = 0.93, task_rows: int = 1024
) -> DataFrame:
    """``id_col``, ``n_links``, ``component_id`` and ``kept`` of every vector.

    Two vectors link if their labels are equal and not null, they have the same length,
    and their cosine is at least ``min_cosine``. Vectors that are null, empty, zero or hold null or
    non-finite components link with nothing. Rows that repeat an id count as one vector,
    the smallest. Rows without an id come back one for one, without links or component, as kept.
    """
    distance = 2 * (1 - min_cosine) + SLACK
    named = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    base = named.where("id is not null").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("v")).select("id", "v.*")
    usable = F.when(~F.exists("vector", lambda x: x.isNull()), F.col("vector"))
    base = saved(base.withColumn("cells", range_cells(usable, distance)))
    placed = (
        base.where("label is not null and cells is not null")
        .select("id", "label", "vector", F.size("vector").alias("size"), F.posexplode("cells").alias("block", "cell"))
        .withColumn("up", F.explode(F.array(F.lit(0), F.lit(1))))
        .select("id", "label", "size", "block", (F.col("cell") + F.col("up")).alias("cell"), (F.col("up") == 0).alias("home"), "vector")
    )
    tasks = bounded_tasks(placed, ["label", "size", "block", "cell"], "id", task_rows)

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["home", "id"], ascending=[False, True], ignore_index=True)
        ids, part, block = group["id"].to_numpy(), group["part"].to_numpy(), int(group["block"][0])
        homes, two = int(group["home"].sum()), group["part_a"][0] != group["part_b"][0]
        x = _unit(np.stack(group["vector"].to_numpy()).astype(float))
        turned = x @ rotation(x.shape[1])
        own = turned[:, _blocks(x.shape[1])[block]]
        norms, budget = (own * own).sum(axis=1), distance * own.shape[1] / x.shape[1] + 1e-6
        links, a, b = np.zeros(len(ids), np.int64), [], []
        for at in range(0, homes, 256):
            to = min(at + 256, homes)
            i, j = (norms[at:to, None] + norms - 2 * own[at:to] @ own.T <= budget).nonzero()
            i += at
            pair = (i < j) & (part[i] != part[j]) if two else i < j
            i, j = i[pair], j[pair]
            keep = _linked(x, turned, i, j, block, distance, min_cosine)
            i, j = i[keep], j[keep]
            links += np.bincount(i, minlength=len(ids)) + np.bincount(j, minlength=len(ids))
            root = local_roots(len(ids), i, j)
            moved = (root != np.arange(len(ids))).nonzero()[0]
            a.append(moved)
            b.append(root[moved])
        root = local_roots(len(ids), np.concatenate([*a, []]).astype(int), np.concatenate([*b, []]).astype(int))
        some = links > 0
        return pd.DataFrame({"id": ids[some], "links": links[some], "root": ids[root[some]]})

    found = stored(tasks.groupBy("label", "size", "block", "cell", *TASK).applyInPandas(compare, "id bigint, links bigint, root bigint"), "vector-links")
    counts = found.groupBy("id").agg(F.sum("links").alias("n_links"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    whole = base.select("id").join(counts, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
    whole = whole.select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    nameless = named.where("id is null").select("id", F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"))
    return whole.union(nameless).select(
        F.col("id").alias(id_col), "n_links", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept")
    )
