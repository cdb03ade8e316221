"""Toxic passages as maximum-scoring segments of token log-odds.

Labelled texts say how much likelier a word is in a toxic text than in others. Few texts
hold a given word, so its share starts from that of its beginning, one letter shorter, as
a Dirichlet prior: an inflected insult counts like its stem. A linear scan finds every
segment of a text whose scores add up highest. Scores of chance segments follow an
extreme-value distribution, which turns the segments of a text into one p-value and,
calibrated on labelled texts kept apart, into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnscope.llm.storage import stored
from returnscope.operators.windows import top_k_per_group

WORD = re.compile(r"[^\W\d_]+")
#: Letters of a word whose beginnings are counted, and the sign that ends a whole word.
STEM, END = 9, "$"
#: Texts that the prior weighs, and log-odds that a word must exceed to count for a toxic passage.
PRIOR, MARGIN = 15.0, 1.0
#: A passage is reported if so many of its score are expected by chance in a text of that length.
SIGNIFICANT = 0.01
REMEMBERED, REMEMBERED_LENGTH = 300_000, 40


def beginnings(word: str) -> list[str]:
    """The word's beginnings, shortest first, and the whole word with its end."""
    return [word[:k] for k in range(1, min(len(word), STEM) + 1)] + [word + END]


def log_odds(counts: pd.DataFrame, toxic: int, others: int) -> dict[str, float]:
    """Log-odds of each beginning against that of any word; those equal to their own beginning's are left out.

    ``counts`` has ``token`` and the number of ``toxic`` and ``clean`` texts that hold it.
    """
    base = toxic / (toxic + others)
    share, odds = {"": base}, {"": 0.0}
    for row in counts.assign(size=counts["token"].str.len()).sort_values("size").itertuples(index=False):
        before = row.token[:-1][:STEM]
        while before not in share:
            before = before[:-1]
        own = (row.toxic + PRIOR * share[before]) / (row.toxic + row.clean + PRIOR)
        own = share[row.token] = min(max(own, 1e-6), 1 - 1e-6)
        odds[row.token] = round(float(np.log(own / (1 - own) * (1 - base) / base)), 2)
    return {t: x for t, x in odds.items() if not t or x != odds.get(t[:-1][:STEM])}


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """First place, end and total of every maximal scoring segment, in linear time."""
    total = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[float, float, int, int, int]] = []
    for at in np.flatnonzero(scores > 0).tolist():
        left, right, first = total[at], total[at + 1], at
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][0] >= left:
                j = found[j][4]  # the nearest earlier segment that begins at a lower total
            if j < 0 or found[j][1] >= right:
                break
            left, first = found[j][0], found[j][2]
            del found[j:]
        found.append((left, right, first, at + 1, j))
    return [(first, end, float(right - left)) for left, right, first, end, _ in found]


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Log-odds of word beginnings, the extreme-value parameters and the final calibration."""

    odds: dict[str, float]
    decay: float = 1.0
    density: float = 1.0
    slope: float = 0.0
    intercept: float = 0.0

    def surprise(self, words: int, totals: list[float]) -> float:
        """Minus the log of the chance that other texts of this length hold segments as high as the best ones."""
        if not totals:
            return 0.0
        t = np.cumsum(self.decay * np.sort(totals)[::-1] - np.log(self.density * words))
        r = np.arange(1, len(t) + 1)
        ways = 2 * np.cumsum(np.log(r)) - np.log(r)
        return float(max(0.0, np.max(t - (r - 1) * np.log(np.maximum(t, 1)) + ways, where=t > r, initial=0.0)))

    def probability(self, surprise: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * np.log1p(surprise) + self.intercept, -500, 500))))


class Scanner(dict[str, float]):
    """Scores words by their longest known beginning and remembers the words it has met."""

    def __init__(self, model: ToxicityModel) -> None:
        self.model = model

    def __missing__(self, word: str) -> float:
        odds = self.model.odds
        score = next((odds[b] for b in reversed(beginnings(word.lower())) if b in odds), 0.0) - MARGIN
        if len(word) <= REMEMBERED_LENGTH:
            self[word] = score
        return score

    def scores(self, text: str | None) -> np.ndarray:
        """One score a word. A word counts for a passage only where it first occurs."""
        if len(self) > REMEMBERED:
            self.clear()
        words, met = WORD.findall(text or ""), set()
        scores = np.fromiter(map(self.__getitem__, words), float, len(words))
        for at in np.flatnonzero(scores > 0).tolist():
            word = words[at].lower()
            if word in met:
                scores[at] = 0.0
            met.add(word)
        return scores

    def judge(self, text: str | None) -> tuple[float, list[tuple[int, int]]]:
        """The text's score and its significant passages as pairs of character places."""
        scores = self.scores(text)
        found = segments(scores)
        least = np.log(max(self.model.density * len(scores), 1e-300) / SIGNIFICANT) / self.model.decay
        high = [(first, end) for first, end, total in found if total >= least]
        spans = [m.span() for m in WORD.finditer(text)] if high else []
        surprise = self.model.surprise(len(scores), [s[2] for s in found])
        return self.model.probability(surprise), [(spans[first][0], spans[end - 1][1]) for first, end in high]


@lru_cache(maxsize=1)
def scanner(model: ToxicityModel) -> Scanner:
    """The worker's scanner, kept between tasks."""
    return Scanner(model)


def chance_parameters(scores: np.ndarray, totals: np.ndarray) -> tuple[float, float]:
    """Decay and density of chance segments, from all word scores and segment totals of texts that are not toxic."""
    low, high = 0.01, 20.0
    if not (scores > 0).any():
        return 1.0, 1.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (low, middle) if np.exp(middle * scores).mean() > 1 else (middle, high)
    least = np.quantile(totals, 0.9)
    return low, float((totals >= least).sum() * np.exp(low * least) / len(scores))


def calibrate(x: np.ndarray, toxic: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and intercept of a logistic curve through the logarithm of labelled texts' surprise. Both labels weigh the same."""
    design = np.column_stack([x, np.ones(len(x))])
    target = np.where(toxic, (toxic.sum() + 1) / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2))
    weight = np.where(toxic, 0.5 / max(toxic.sum(), 1), 0.5 / max((~toxic).sum(), 1)) * len(x)
    best = np.array([0.0, 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ best, -30, 30)))
        bend = (design * (weight * p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        best = best - np.clip(np.linalg.solve(bend, design.T @ (weight * (p - target)) + 1e-3 * best), -2, 2)
    return max(float(best[0]), 0.0), float(best[1])


def train(
    documents: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, *, per_class: int = 10_000, table_size: int = 400_000
) -> ToxicityModel:
    """Learn from at most ``per_class`` texts labelled 1 and as many labelled 0, chosen by a hash of the id.

    Three quarters of them give the log-odds of at most ``table_size`` word beginnings, those in most
    texts; the rest calibrates. Null ids and labels, other labels and ids labelled both ways teach
    nothing. Unless both labels occur, every text gets the same score: 0 without a toxic example, else 1.
    """
    told = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).where("id is not null and label in (0, 1)")
    told = told.groupBy("id").agg(F.min("label").alias("label"), F.max("label").alias("other")).where("label = other").drop("other")
    ids = top_k_per_group(told, ["label"], [F.xxhash64("id"), F.col("id")], per_class, salt_from=["id"])
    texts = documents.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    # At most twice per_class ids, so they fit into every task.
    sample = texts.join(F.broadcast(ids.select("id", "label")), "id").withColumn("kept_apart", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(4)) == 0)
    sample = stored(sample, "labelled-texts")
    sizes = Counter({r.label: r["count"] for r in sample.where("not kept_apart").groupBy("label").count().collect()})
    if not (sizes[0] and sizes[1]):
        return ToxicityModel({"": 0.0}, intercept=50.0 if sizes[1] else -50.0)

    def count(frames):
        seen: tuple[Counter[str], Counter[str]] = (Counter(), Counter())
        for frame in frames:
            for text, label in zip(frame["text"], frame["label"], strict=True):
                seen[label].update({b for word in set(WORD.findall(text.lower())) for b in beginnings(word)})
        for label, counts in enumerate(seen):
            for some in batched(counts.items(), 20_000):
                yield pd.DataFrame(some, columns=["token", "n"]).assign(label=label)

    counted = sample.where("not kept_apart").select("text", "label").mapInPandas(count, "token string, label int, n bigint")
    sums = [F.sum(F.when(F.col("label") == k, F.col("n")).otherwise(0)).alias(name) for k, name in enumerate(("clean", "toxic"))]
    frequent = counted.groupBy("token").agg(*sums).where("clean + toxic >= 3")
    table = frequent.orderBy(F.desc(F.col("clean") + F.col("toxic")), F.length("token"), "token").limit(table_size).toPandas()
    draft = ToxicityModel(log_odds(table, sizes[1], sizes[0]))
    shared = documents.sparkSession.sparkContext.broadcast(draft)

    @F.pandas_udf("values array<float>, repeats array<int>, totals array<double>, words int")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            scores = scanner(shared.value).scores(text)
            values, repeats = np.unique(scores.astype("f4"), return_counts=True)
            rows.append((values, repeats, [s[2] for s in segments(scores)], len(scores)))
        return pd.DataFrame(rows, columns=["values", "repeats", "totals", "words"])

    apart = sample.where("kept_apart").select("label", scan("text").alias("s")).select("label", "s.*").toPandas()
    clean = apart[apart["label"] == 0]
    if clean.empty:
        return ToxicityModel(draft.odds, slope=1.0, intercept=-10.0)
    scores = np.repeat(np.concatenate([*clean["values"]]), np.concatenate([*clean["repeats"]])).astype(float)
    decay, density = chance_parameters(scores, np.concatenate([*clean["totals"]]))
    model = ToxicityModel(draft.odds, decay, density)
    x = np.array([model.surprise(n, list(t)) for n, t in zip(apart["words"], apart["totals"], strict=True)])
    return ToxicityModel(draft.odds, decay, density, *calibrate(np.log1p(x), apart["label"].to_numpy() == 1))


def score_texts(text: Column, model: ToxicityModel, spark) -> Column:
    """A struct with ``score`` from 0 to 1 and ``passages``: places in the text where significant ones start and end.

    Null texts and texts without a letter have no passage and the score of a text without any evidence.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("score double, passages array<struct<start:int,end:int>>")
    def of(texts: pd.Series) -> pd.DataFrame:
        judged = [scanner(shared.value).judge(t) for t in texts]
        return pd.DataFrame({"score": [s for s, _ in judged], "passages": [[{"start": a, "end": b} for a, b in p] for _, p in judged]})

    return of(text)
