"""Language identification with error-correcting output codes.

Every language has a codeword of plus and minus ones. For each position a logistic
regression over hashed byte trigrams of the lower-cased text says how likely a plus is.
A text gets the language whose codeword has the least loss, each position weighted by
how well its classifier does, and is flagged where the runner-up comes close.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnscope.operators.windows import top_k_per_group

UNKNOWN = "und"
FEATURES = 1 << 12
#: ASCII bytes that are no letter count as one separator.
_FOLD = np.array([b if b > 127 or chr(b).isalpha() else 32 for b in range(256)], np.uint32)


def has_letter(text: str) -> bool:
    """Whether any character is a letter; signs such as a half or a circled two are none."""
    return any(map(str.isalpha, text))


def trigram_vector(text: str) -> np.ndarray:
    """Unit vector of the square roots of the hashed trigram counts of a whole text."""
    data, counts = np.frombuffer(f" {text.lower()} ".encode(), np.uint8), np.zeros(FEATURES)
    for at in range(0, max(len(data) - 2, 1), 1 << 20):
        b = _FOLD[data[at : at + (1 << 20) + 2]]
        keys = (b[:-2] * np.uint32(0x9E3779B1) ^ b[1:-1] * np.uint32(0x85EBCA6B) ^ b[2:] * np.uint32(0xC2B2AE35)) >> np.uint32(20)
        counts += np.bincount(keys, minlength=FEATURES)
    vector = np.sqrt(counts)
    return vector / max(np.linalg.norm(vector), 1e-12)


def codewords(languages: int) -> np.ndarray:
    """One row of plus and minus ones a language: all splits of few languages, random ones of many."""
    if languages <= 5:
        rows = np.array(list(product((-1, 1), repeat=languages)))[2 ** (languages - 1) : -1].T
        return rows if rows.size else np.ones((languages, 1), int)
    rng, length = np.random.default_rng(languages), 10 * int(np.ceil(np.log2(languages)))
    tries = [rng.choice((-1, 1), size=(languages, length)) for _ in range(200)]
    return max(tries, key=lambda c: (np.abs(c.sum(axis=0)) < languages).all() * (length - (c @ c.T - 2 * length * np.eye(languages)).max()))


@dataclass(frozen=True)
class LanguageModel:
    """Codewords, classifiers and their weights."""

    languages: tuple[str, ...]
    codes: np.ndarray
    coefficients: np.ndarray
    intercepts: np.ndarray
    weights: np.ndarray

    def predict(self, text: str | None, margin: float = 0.2) -> tuple[str, float, bool]:
        """Language, score from 0 to 1 and whether the choice is ambiguous (no letter, or a runner-up within ``margin``)."""
        if not text or not has_letter(text) or not self.languages:
            return UNKNOWN, 0.0, True
        votes = trigram_vector(text) @ self.coefficients + self.intercepts
        loss = np.logaddexp(0, -self.codes * votes) @ self.weights
        share = np.exp(loss.min() - loss)
        share /= share.sum()
        best = np.sort(share)[::-1]
        return self.languages[int(loss.argmin())], float(best[0]), bool(len(best) > 1 and best[0] - best[1] < margin)


def train(labelled: DataFrame, id_col: str, text_col: str, language_col: str, *, per_language: int = 400, steps: int = 300) -> LanguageModel:
    """Fit on at most ``per_language`` texts of each language, chosen by a hash of the id.

    Rows without a language, id or letter teach nothing. Without any labelled row every
    prediction is ``und``; of a single language, all texts with a letter get it.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(language_col).alias("language"), F.col(text_col).alias("text"))
    rows = rows.where("id is not null and language is not null and text is not null")
    ids = top_k_per_group(rows.select("id", "language"), ["language"], [F.xxhash64("id"), F.col("id")], per_language, salt_from=["id"])

    @F.pandas_udf("binary")
    def vector(texts: pd.Series) -> pd.Series:
        return pd.Series([trigram_vector(t).astype("<f4").tobytes() if has_letter(t) else None for t in texts])

    # The chosen ids number at most per_language for each language, so they fit into every task.
    chosen = rows.join(F.broadcast(ids.select("id", "language").distinct()), ["id", "language"])
    found = [r for r in chosen.select("language", vector("text").alias("vector")).collect() if r.vector is not None]
    languages = tuple(sorted({r.language for r in found}))
    if not languages:
        return LanguageModel((), np.ones((0, 1)), np.zeros((FEATURES, 1)), np.zeros(1), np.ones(1))
    x = np.stack([np.frombuffer(r.vector, "<f4") for r in found])
    which = np.array([languages.index(r.language) for r in found])
    codes = codewords(len(languages))
    y = codes[which]
    balance = (len(which) / np.bincount(which))[which][:, None]
    balance /= balance.mean()
    w, b, mw, mb = np.zeros((FEATURES, codes.shape[1])), np.zeros(codes.shape[1]), 0.0, 0.0
    for _ in range(steps):
        slope = -y * balance / (1 + np.exp(y * (x @ w + b))) / len(y)
        mw, mb = 0.9 * mw - 5 * (x.T @ slope + 1e-5 * w), 0.9 * mb - 5 * slope.sum(axis=0)
        w, b = w + mw, b + mb
    right = ((x @ w + b) * y > 0).mean(axis=0)
    return LanguageModel(languages, codes, w, b, np.log((right + 0.01) / (1.01 - right)).clip(0.1) / 4)


def identify(text: Column, model: LanguageModel, spark) -> Column:
    """A struct ``lang_pred``, ``score``, ``ambiguous`` for a text column. Null texts and texts without a letter are ``und``."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score", "ambiguous"])

    return of(text)


def teaches(id_col: str) -> Column:
    """Whether a document may be learned from: four fifths of them, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 != 0, F.lit(False))
