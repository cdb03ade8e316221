"""Packing token pieces into training sequences by vector best fit.

A sequence has three capacities: tokens, documents and attention cost (the sum of the
squared piece lengths). Pieces are taken longest first, and each goes to the open
sequence that holds it within every capacity and suits it best: by the least weighted
residual norm or by the largest weighted dot product of demand and residual.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnscope.llm.storage import saved
from returnscope.llm.tokens import id_encoder, read_definition

#: Weight of tokens, documents and attention cost when sequences are compared.
WEIGHTS = (1.0, 0.01, 0.01)


def token_pieces(
    documents: DataFrame, id_col: str, text_col: str, tokenizer: str, *, end_id: int = 0, max_tokens: int = 2048, keep: Sequence[str] = ()
) -> DataFrame:
    """Cut each document's ids, closed by ``end_id``, into pieces of at most ``max_tokens``.

    Only longer documents are cut; their first piece takes what is left over from full
    ones. Null and empty texts are one piece of the end id alone. ``keep`` names columns that every piece takes over.
    """
    definition = documents.sparkSession.sparkContext.broadcast(read_definition(tokenizer))
    end = end_id.to_bytes(4, "little")

    def cut(batches):
        encode = id_encoder(definition.value)
        for batch in batches:
            rows = []
            for row, text in enumerate(batch.column("text").to_pylist()):
                ids = encode(text) + end
                n = len(ids) // 4
                to = (n - 1) % max_tokens + 1
                at = 0
                for piece in range(-(-n // max_tokens)):
                    rows.append((row, piece, at, to - at, zlib.crc32(ids[4 * at : 4 * to])))
                    at, to = to, to + max_tokens
            if rows:
                row, piece, *others = map(pa.array, zip(*rows, strict=True))
                # Ids stay Arrow values: pandas would turn large ones beside a null into rounded numbers.
                columns = [batch.column("id").take(row), piece.cast(pa.int32()), *others, *[batch.column(c).take(row) for c in keep]]
                yield pa.RecordBatch.from_arrays(columns, ["id", "piece", "start", "length", "ids_crc32", *keep])

    kind = documents.schema[id_col].dataType.simpleString()
    kept = "".join(f", `{c}` {documents.schema[c].dataType.simpleString()}" for c in keep)
    pieces = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *keep).mapInArrow(
        cut, f"id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint{kept}"
    )
    return pieces.withColumnRenamed("id", id_col)


def best_fit(lengths: np.ndarray, capacity: np.ndarray, by: str = "residual") -> np.ndarray:
    """The bin of each length, given in descending order. No length may exceed the capacities alone."""
    weights, bins = np.array(WEIGHTS), np.empty(len(lengths), np.int64)
    left, name, opened, used = np.empty((len(lengths) + 1, 3)), np.empty(len(lengths) + 1, np.int64), 0, 0
    least = lengths[-1] if len(lengths) else 0
    for k, length in enumerate(lengths):
        demand = np.array((length, 1, length * length)) / capacity
        rest = left[:used] - demand
        fits = (rest >= -1e-12).all(axis=1).nonzero()[0]
        if len(fits):
            score = (rest[fits] ** 2) @ weights if by == "residual" else -(left[fits] @ (weights * demand))
            at = fits[score.argmin()]
            left[at] = rest[at]
        else:
            at, left[used], name[used] = used, 1 - demand, opened
            used, opened = used + 1, opened + 1
        bins[k] = name[at]
        if left[at, 0] * capacity[0] < least - 1e-6:
            used -= 1
            left[at], name[at] = left[used], name[used]
    return bins


def pack(
    pieces: DataFrame,
    id_col: str,
    *,
    max_tokens: int = 2048,
    max_documents: int | None = None,
    max_attention: int | None = None,
    by: str = "residual",
    group_pieces: int = 20_000,
    slot_col: str | None = None,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (the place in the sequence, without gaps from 0).

    Pieces are dealt by hash into groups of about ``group_pieces``, each packed on its own, so
    at most one sequence a group is left poorly filled. Without ``max_documents`` and
    ``max_attention`` only the tokens bind. With ``slot_col``, a place in an order of slots of about equal
    size, neighbouring slots are packed together and sequences are numbered in that order. A piece that exceeds a capacity alone is an error.
    """
    capacity = np.array([max_tokens, max_documents or max_tokens, max_attention or max_tokens**2], float)
    pieces = saved(pieces)
    groups = -(-pieces.count() // group_pieces) or 1
    group = F.pmod(F.xxhash64(id_col, "piece", "ids_crc32"), F.lit(groups))
    if slot_col:
        last = pieces.agg(F.max(slot_col)).first()[0] or 0
        group = F.floor(F.coalesce(slot_col, F.lit(0)) * groups / (last + 1))
    dealt = pieces.withColumn("sequence_id", group)

    def fill(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), (id_col, "ascending"), ("piece", "ascending")])
        length = group["length"].to_numpy()
        if length[0] > capacity[0] or length[0] ** 2 > capacity[2]:
            raise ValueError(f"a piece of {length[0]} tokens exceeds the capacity of a sequence")
        bins = best_fit(length, capacity, by)
        place = np.argsort(bins, kind="stable")
        before = np.cumsum(length[place]) - length[place]
        first = np.r_[True, bins[place][1:] != bins[place][:-1]]
        offset = np.empty(len(length), np.int64)
        offset[place] = before - np.maximum.accumulate(np.where(first, before, 0))
        named = group["sequence_id"][0].as_py() * (1 << 32) + bins
        return group.drop_columns("sequence_id").append_column("sequence_id", pa.array(named)).append_column("offset", pa.array(offset))

    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in dealt.schema)}, offset bigint"
    return dealt.groupBy("sequence_id").applyInArrow(fill, schema)
