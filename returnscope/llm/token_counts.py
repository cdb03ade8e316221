"""Token counts of whole texts from a SentencePiece BPE model, mostly by table lookup.

No piece of such a model holds a space after another character, nor a line break. So a
text falls into pre-tokens whose lengths add up: a word with the spaces before it, a
word at the start of a line, and each line break. Lengths of the pre-tokens most frequent
in a bounded sample are broadcast in a compact table; each worker encodes and remembers
the others. No pre-token is shuffled.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnscope.llm.tokens import read_definition

PRETOKEN = re.compile(r" *[^ \n]+|\n| +")
#: The library's own sign for a space.
SPACE = "▁"
REMEMBERED, REMEMBERED_LENGTH = 300_000, 40


def pretokens(text: str) -> list[str]:
    """The pre-tokens of a text, which the library reads as if a space stood before it."""
    return PRETOKEN.findall(" " + text.replace(SPACE, " ")) if text else []


@lru_cache(maxsize=1)
def _processor(model: bytes) -> tuple[sentencepiece.SentencePieceProcessor, dict[str, int]]:
    return sentencepiece.SentencePieceProcessor(model_proto=model), {"\n": 1}


def pretoken_lengths(model: bytes, names: list[str]) -> list[int]:
    """Tokens of each pre-token. The line break set before it keeps the library from adding a space."""
    return [len(x) - 2 for x in _processor(model)[0].encode(["\n" + n for n in names], num_threads=1)]


def check_model(model: bytes) -> None:
    """Fail for a model whose pieces could join two pre-tokens or whose text is rewritten first."""
    processor = _processor(model)[0]
    pieces = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
    if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in pieces) or processor.encode("\n", out_type=str) != [SPACE, "<0x0A>"]:
        raise ValueError("the model joins words or rewrites line breaks, so lengths of pre-tokens do not add up")


def frequent_pretokens(texts: DataFrame, text_col: str, size: int, sample_documents: int) -> list[str]:
    """The ``size`` most frequent pre-tokens of at most ``sample_documents`` texts, counted by one task.

    The task keeps at most eight times ``size`` counters and lowers all of them when more are
    needed, so memory is bounded and a frequent pre-token is never lost.
    """

    def count(frames):
        seen: Counter[str] = Counter()
        for frame in frames:
            for text in frame["text"]:
                seen.update(pretokens(text))
                if len(seen) > 8 * size:
                    least = sorted(seen.values(), reverse=True)[4 * size]
                    seen = Counter({k: n - least for k, n in seen.items() if n > least})
        top = sorted(seen, key=lambda k: (-seen[k], k))
        yield pd.DataFrame({"name": [k for k in top if len(k) <= REMEMBERED_LENGTH][:size]}, dtype=object)

    share = min(1.0, 1.2 * sample_documents / max(texts.count(), 1))
    chosen = texts.select(F.col(text_col).alias("text")).sample(share, seed=0).limit(sample_documents)
    return [r.name for r in chosen.coalesce(1).mapInPandas(count, "name string").collect()]


def count_tokens(
    documents: DataFrame, id_col: str, text_col: str, model_path: str, *, limit: int = 4096, table_size: int = 30_000, sample_documents: int = 5_000
) -> DataFrame:
    """``id_col``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) of every row.

    Null and empty texts have no bytes and no tokens. The table of frequent pre-tokens comes from
    ``sample_documents`` documents at most. It only saves time: counts are exact for any sample.
    """
    spark = documents.sparkSession
    model = read_definition(model_path)
    check_model(model)
    names = frequent_pretokens(documents, text_col, table_size, sample_documents)
    shared = spark.sparkContext.broadcast((model, dict(zip(names, pretoken_lengths(model, names), strict=True))))

    @F.pandas_udf("bigint")
    def tokens(texts: pd.Series) -> pd.Series:
        model, table = shared.value
        own, out = _processor(model)[1], []
        for text in texts:
            parts = pretokens(text) if text else []
            sizes = list(map(table.get, parts))
            missed = [p for p, n in zip(parts, sizes, strict=True) if n is None]
            new = [p for p in set(missed) if p not in own]
            if new:
                if len(own) + len(new) > REMEMBERED:
                    own.clear()
                    new = list(set(missed))
                own.update(zip(new, pretoken_lengths(model, new), strict=True))
            out.append(sum(filter(None, sizes)) + sum(map(own.__getitem__, missed)))
            for part in new:
                if len(part) > REMEMBERED_LENGTH:
                    del own[part]
        return pd.Series(out, dtype="int64")

    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint")
    counted = documents.select(F.col(id_col), size.alias("n_bytes"), tokens(F.col(text_col)).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
