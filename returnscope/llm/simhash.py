"""SimHash near-duplicates found with anchor points of a covering code.

A fingerprint has 64 bits. They are cut into three segments, so two fingerprints
that differ in at most ``max_bits`` bits differ in at most ``max_bits // 3`` bits of
one segment. The anchors of a segment are the codewords of the binary Golay code:
each 23-bit word lies within 3 bits of exactly one. Every fingerprint is copied to
all anchors within the covering radius plus the segment's threshold, so each pair
meets at the home anchor of either, where whole fingerprints are compared.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnscope.llm.components import connected_components, local_roots
from returnscope.llm.pairing import TASK, bounded_tasks
from returnscope.llm.storage import saved

COVERING_RADIUS = 3
#: Start and width of the three segments of a fingerprint.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Generator polynomial of the binary Golay code of length 23.
GENERATOR = 0b110001110101


def text_fingerprint(text: str | None, words: int) -> int:
    """SimHash of the text's shingles of ``words`` words; 0 without any word.

    A-Z count as a-z, words are split at ASCII white space, and a repeated shingle
    votes each time. A bit is set if more than half of the shingles' XXH64 (seed 42)
    have it. A text of fewer words is one shingle.
    """
    tokens = text.encode().lower().split() if text else []
    if not tokens:
        return 0
    runs = zip(*(tokens[i:] for i in range(words)), strict=False) if len(tokens) >= words else [tokens]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(x, 42) for x in map(b" ".join, runs)), np.uint64)
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        some = hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, words: int) -> Column:
    """The 64-bit fingerprint of a text column as a bigint."""

    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, words) for t in texts], dtype="int64")

    return of(text)


@lru_cache(maxsize=4)
def _anchor_offsets(radius: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Syndrome of each byte of a word, and per syndrome the offsets to all anchors within ``radius``, nearest first."""

    def syndrome(word: int) -> int:
        for bit in range(22, 10, -1):
            if word >> bit & 1:
                word ^= GENERATOR << (bit - 11)
        return word

    per_byte = np.array([[syndrome(b << 8 * k) if b << 8 * k < 1 << 23 else 0 for b in range(256)] for k in range(3)])
    lists: list[list[int]] = [[] for _ in range(1 << 11)]
    for weight in range(radius + 1):
        for bits in combinations(range(23), weight):
            word = sum(1 << b for b in bits)
            lists[syndrome(word)].append(word)
    counts = np.array([len(x) for x in lists])
    table = np.zeros((len(lists), counts.max()), np.int32)
    for row, offsets in zip(table, lists, strict=True):
        row[: len(offsets)] = offsets
    return per_byte, table, counts


def _anchors(frames, radius: int):
    per_byte, table, counts = _anchor_offsets(radius)
    for frame in frames:
        whole = frame["fingerprint"].to_numpy().astype(np.int64).view(np.uint64)
        for segment, (start, width) in enumerate(SEGMENTS):
            word = (whole >> np.uint64(start) & np.uint64((1 << width) - 1)).astype(np.int64)
            s = per_byte[0][word & 255] ^ per_byte[1][word >> 8 & 255] ^ per_byte[2][word >> 16]
            row = np.repeat(np.arange(len(word)), counts[s])
            place = np.arange(len(row)) - np.repeat(np.cumsum(counts[s]) - counts[s], counts[s])
            yield pd.DataFrame(
                {
                    "segment": np.int32(segment),
                    "anchor": (word[row] ^ table[s[row], place]).astype(np.int32),
                    "home": place == 0,
                    "fingerprint": frame["fingerprint"].to_numpy()[row],
                }
            )


def linked_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within ``max_bits`` bits of each other.

    ``distinct`` has one row per ``fingerprint``. Of each task only a spanning set of
    links comes back, so a dense group costs one link a member and not one a pair.
    """
    radius = COVERING_RADIUS + max_bits // len(SEGMENTS)
    members = distinct.select("fingerprint").mapInPandas(
        lambda frames: _anchors(frames, radius), "segment int, anchor int, home boolean, fingerprint bigint"
    )
    tasks = bounded_tasks(members, ["segment", "anchor"], "fingerprint", 2048)

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("home", ascending=False, ignore_index=True)
        value, part = group["fingerprint"].to_numpy(), group["part"].to_numpy()
        bits, homes, two = value.view(np.uint64), int(group["home"].sum()), group["part_a"][0] != group["part_b"][0]
        a, b = [], []
        for at in range(0, homes, 256):
            near = np.bitwise_count(bits[at : min(at + 256, homes), None] ^ bits[None, :]) <= max_bits
            i, j = near.nonzero()
            i += at
            keep = part[i] != part[j] if two else i < j
            root = local_roots(len(value), i[keep], j[keep])
            moved = (root != np.arange(len(value))).nonzero()[0]
            a.append(moved)
            b.append(root[moved])
        root = local_roots(len(value), np.concatenate([*a, []]).astype(int), np.concatenate([*b, []]).astype(int))
        moved = (root != np.arange(len(value))).nonzero()[0]
        return pd.DataFrame({"a": value[moved], "b": value[root[moved]]})

    return tasks.groupBy("segment", "anchor", *TASK).applyInPandas(compare, "a bigint, b bigint")


def near_duplicates(documents: DataFrame, id_col: str, text_col: str, *, words: int = 4, max_bits: int = 4) -> DataFrame:
    """``id_col``, ``fingerprint`` (bigint) and ``component_id`` of every document.

    ``component_id`` is the smallest id reachable over links of at most ``max_bits``
    differing bits, the document itself included. Null, empty and blank texts have
    fingerprint 0 and link like any other. Repeated rows stay and share a component;
    a null id stays null and never names a component unless no other id is there.
    """
    hashed = saved(documents.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), words).alias("fingerprint")))
    distinct = saved(hashed.groupBy("fingerprint").agg(F.min("id").alias("first_id")))
    groups = connected_components(linked_fingerprints(distinct, max_bits))
    named = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    named = saved(named.withColumn("component", F.coalesce("component", "fingerprint")))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    lookup = named.join(smallest, "component").select("fingerprint", "component_id")
    return hashed.join(lookup, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def hex_fingerprint(value: Column) -> Column:
    """A fingerprint as 16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))
