"""Interleaving sources by target weight with a Pfair schedule.

Documents of a source form blocks of equal size. Sources with blocks left share the slots
by weight: when one runs out, its share passes to the others. So each block has a time at
which its turn begins and one by which it is due. Each slot takes the block with the earliest
deadline among those whose turn has begun, which keeps every source less than one block
away from its share after any number of slots, until the last block is placed.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator, Mapping
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnscope.operators.windows import running_totals


def whole_parts(weights: Mapping[str | None, float], period: int) -> dict[str | None, int]:
    """Weights as whole parts of ``period``, at least 1 each, by largest remainder."""
    total = sum(weights.values())
    if min(weights.values()) <= 0 or len(weights) > period:
        raise ValueError("weights must be positive and sources no more than the slots of a period")
    exact = {k: 1 + Fraction(v) / Fraction(total) * (period - len(weights)) for k, v in weights.items()}
    parts = {k: int(v) for k, v in exact.items()}
    for k in sorted(exact, key=lambda k: (parts[k] - exact[k], str(k)))[: period - sum(parts.values())]:
        parts[k] += 1
    return parts


def pfair_slots(blocks: Mapping[str | None, int], weights: Mapping[str | None, float] | None = None) -> Iterator[tuple[str | None, int]]:
    """Source and its block for every slot until all blocks are placed; without ``weights``, all sources end together."""
    names = sorted(blocks, key=lambda k: (k is None, str(k)))
    count = np.array([blocks[k] for k in names], float)
    weight = np.array([(weights or blocks)[k] for k in names], float)
    # In a unit of time a source with blocks left gets as many slots as it weighs.
    order = np.argsort(count / weight)
    ends = (count / weight)[order]
    filled = np.cumsum(np.diff(ends, prepend=0) * np.cumsum(weight[order][::-1])[::-1])
    clock = np.interp(np.arange(1, count.sum() + 1), np.r_[0, filled], np.r_[0, ends])
    ready, coming = [], [(0.0, i, 0) for i in range(len(names))]
    count, weight = count.tolist(), weight.tolist()
    for now in (clock * (1 - 1e-12)).tolist():
        while coming and (coming[0][0] < now or not ready):
            _, i, k = heapq.heappop(coming)
            heapq.heappush(ready, ((k + 1) / weight[i], i, k))
        due, i, k = heapq.heappop(ready)
        yield names[i], k
        if k + 1 < count[i]:
            heapq.heappush(coming, (due, i, k + 1))


def mixed(
    documents: DataFrame,
    id_col: str,
    text_col: str,
    source_col: str,
    *,
    weights: Mapping[str | None, float] | None = None,
    evenness: float = 0.3,
    block_bytes: int = 1 << 16,
    period: int = 10_000,
) -> DataFrame:
    """Add ``mix_block``, ``mix_slot`` and ``in_mix`` to every document.

    A source's documents follow each other by a hash of the id and are cut into blocks of
    ``block_bytes`` bytes of text; a document belongs to the block in which it starts. Every block
    has a slot of its own. Read by ``mix_slot``, the documents have the target weights until the
    first source runs out, and from there the weights of the sources that remain. ``in_mix`` is
    true for all documents, unless ``weights`` are given: then it marks the part that has exactly these.
    Without them a source weighs its bytes to the power ``1 - evenness``. Weights are rounded to parts
    of ``period``, or of ten times the number of sources if that is more. Null sources form a source;
    null and empty texts count one byte.
    """
    spark = documents.sparkSession
    own = [c for c in documents.columns if c not in ("mix_block", "mix_slot", "in_mix")]
    rows = documents.select(*own).withColumn("__size", F.greatest(F.coalesce(F.octet_length(text_col), F.lit(0)), F.lit(1)).cast("bigint"))
    sums = rows.groupBy(source_col, F.col(source_col).cast("string").alias("__source")).agg(F.sum("__size")).collect()
    totals, written = {r[0]: r[2] for r in sums}, {r[0]: r[1] for r in sums}
    if not totals:
        return documents.select(*own, *[F.lit(0).cast("bigint").alias(c) for c in ("mix_block", "mix_slot")], F.lit(True).alias("in_mix"))
    period = max(period, 10 * len(totals))
    blocks = {k: ceil(v / block_bytes) for k, v in totals.items()}
    parts = whole_parts({k: weights[k] if weights else v ** (1 - evenness) for k, v in totals.items()}, period)
    slots = defaultdict(list)
    for slot, (name, _) in enumerate(pfair_slots(blocks, parts)):
        slots[name].append(slot)
    end = min(blocks[k] * period // parts[k] for k in parts) if weights else sum(blocks.values())
    columns = [pa.array([written[k] for k in slots], pa.string()), pa.array(slots.values(), pa.list_(pa.int64()))]
    plan = spark.createDataFrame(pa.table(columns, ["__source", "__slots"]))

    groups = max(1, ceil(sum(totals.values()) / (64 << 20)))
    order = F.pmod(F.xxhash64(F.col(id_col)), F.lit(1 << 31))
    keyed = rows.withColumn("__order", order).withColumn("__bucket", F.floor(F.col("__order") * groups / (1 << 31)))
    placed = running_totals(keyed, [source_col], "__bucket", ["__order", id_col, F.xxhash64(text_col)], ["__size"], prefix="__before")
    placed = placed.withColumn("mix_block", F.floor(F.col("__before__size") / block_bytes))
    # One row a source, with one slot a block.
    joined = placed.join(F.broadcast(plan), F.col(source_col).cast("string").eqNullSafe(F.col("__source")))
    slot = F.get("__slots", F.col("mix_block").cast("int"))
    return joined.withColumn("mix_slot", slot).withColumn("in_mix", F.col("mix_slot") < end).select(*own, "mix_block", "mix_slot", "in_mix")
