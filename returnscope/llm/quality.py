"""Quality rules whose limits adapt to each language and source.

Fixed base rules reject very short and very repetitive texts. The other measures are
held against limits from quantile sketches: a margin above (or below) what most texts of
the same language and source have. Sketches merge, so the quantiles of a source are blended
with those of its language, and these with those of all texts, the more so the smaller the group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnscope.llm.storage import stored

SPACE = r"[ \t\n\x0B\f\r]+"
MIN_WORDS, MAX_REPEATED = 50, 50
#: Measure, whether low values are odd as well, and the least margin between quantile and limit.
RULES = (("symbols_per_word", False, 0.2), ("word_length", True, 1.5), ("duplicate_lines_per_ten_words", False, 0.25), ("repeated_words", False, 0.3))
#: Limits start from this quantile, so that up to 15 % of odd texts in a group do not move them.
UPPER = 0.85
#: The margin is at least this many times the distance from the median to the quantile.
REACH = 2.0
#: Texts at which a group's own quantiles weigh as much as those of the level above it.
HALF_OWN = 200
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeated_words(hashes: Column) -> Column:
    """Words covered by the sorted positions of repeated windows of three words."""
    step = lambda acc, at: F.struct((acc["n"] + F.least(F.lit(3), at - acc["last"])).alias("n"), at.alias("last"))
    start = F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last"))
    return F.aggregate(hashes, start, step, lambda acc: acc["n"])


def measured(documents: DataFrame, text_col: str) -> DataFrame:
    """Add the columns of ``MEASURES`` for the whole text; null and blank texts count 0 throughout.

    Words are separated by ASCII white space. Columns of these names are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \t\n\x0B\f\r]"))
    held = documents.select(*[c for c in documents.columns if c not in MEASURES])
    split = held.withColumns({"__words": F.array_remove(F.split(text, SPACE), ""), "__lines": lines})
    hashed = split.withColumns(
        {
            "n_words": F.size("__words").cast("bigint"),
            "word_chars": F.length(F.array_join("__words", "")).cast("bigint"),
            "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("bigint"),
            "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("bigint"),
            "__hashes": F.transform("__words", lambda w: F.xxhash64(w)),
        }
    ).drop("__words", "__lines")
    window = lambda h, i: F.xxhash64(h, F.get("__hashes", i + 1), F.get("__hashes", i + 2))
    windows = hashed.withColumn(
        "__windows", F.transform(F.slice("__hashes", F.lit(1), F.greatest(F.size("__hashes") - 2, F.lit(0))), window)
    ).drop("__hashes")
    place = F.sort_array(F.transform("__windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    some = F.size("__windows") > F.size(F.array_distinct("__windows"))
    sorted_ = windows.withColumn("__sorted", F.when(some, place)).drop("__windows")
    again = lambda x, i: (x["h"] == F.get("__sorted", i + 1)["h"]) | ((i > 0) & (x["h"] == F.get("__sorted", i - 1)["h"]))
    repeated = F.sort_array(F.transform(F.filter("__sorted", again), lambda x: x["i"]))
    return sorted_.withColumn("n_repeat_words", F.coalesce(_repeated_words(repeated), F.lit(0)).cast("bigint")).drop("__sorted")


def base_failed() -> Column:
    """Too few words, or more than half of them in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))


def _rates() -> dict[str, Column]:
    words = F.greatest("n_words", F.lit(1)).cast("double")
    return {
        "symbols_per_word": F.col("n_symbols") / words,
        "word_length": F.col("word_chars") / words,
        "duplicate_lines_per_ten_words": F.col("n_dup_lines") / words * 10,
        "repeated_words": F.col("n_repeat_words") / words,
    }


def limits(rows: DataFrame, language: str, source: str) -> DataFrame:
    """Lower and upper limit of each rule per language and source, from all rows that pass the base rules."""
    names = [name for name, _, _ in RULES]
    sound = rows.select(F.col(language).alias("language"), F.col(source).alias("source"), *[c.alias(n) for n, c in _rates().items()], base_failed().alias("failed"))
    sketches = sound.groupBy("language", "source").agg(
        F.count_if(~F.col("failed")).alias("n"),
        *[F.kll_sketch_agg_double(F.when(~F.col("failed"), F.col(n))).alias(n) for n in names],
    )
    groups = stored(sketches, "quality-sketches")
    merge = [F.kll_merge_agg_double(n).alias(n) for n in names]
    levels = [
        groups,
        groups.groupBy("language").agg(F.sum("n").alias("n"), *merge),
        groups.agg(F.sum("n").alias("n"), *merge),
    ]
    found = []
    for at, level in enumerate(levels):
        points = []
        for name, _, _ in RULES:
            quantile = lambda q, name=name: F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double(name, F.lit(q)))
            points += [quantile(q) for q in (1 - UPPER, 0.5, UPPER)]
        keys = [F.col(k) for k in ("language", "source")[: 2 - at]]
        found.append(level.select(*keys, F.col("n").alias(f"n_{at}"), F.array(*points).alias(f"points_{at}")))
    own, by_language, overall = found
    joined = own.alias("o").join(by_language.alias("l"), F.col("o.language").eqNullSafe(F.col("l.language")))
    joined = joined.select("o.*", "n_1", "points_1").join(overall, F.lit(True))

    def blended(size: str, points: str, above: Column) -> Column:
        weight = F.col(size) / (F.col(size) + HALF_OWN)
        return F.zip_with(points, above, lambda x, y: F.coalesce(weight * x + (1 - weight) * y, y))

    placed = joined.withColumn("points", blended("n_1", "points_1", F.col("points_2")))
    placed = placed.withColumn("points", blended("n_0", "points_0", F.col("points")))
    bounds = {}
    for k, (name, both, least) in enumerate(RULES):
        low, middle, high = (F.get("points", F.lit(3 * k + i)) for i in range(3))
        margin = lambda spread, least=least: F.greatest(REACH * spread, F.lit(least))
        bounds |= {f"{name}_low": low - margin(middle - low) if both else F.lit(-1.0), f"{name}_high": high + margin(high - middle)}
    return stored(placed.select("language", "source", F.struct(*[c.alias(k) for k, c in bounds.items()]).alias("limits")), "quality-limits")


def judged(rows: DataFrame, language: str, source: str) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured rows, which are read twice and so best stored.

    A row is kept if it passes the base rules and lies within every limit of its language and
    source; null languages and sources are groups like any other.
    """
    found = limits(rows, language, source).select(F.col("language").alias("__language"), F.col("source").alias("__source"), "limits")
    joined = rows.join(found, F.col(language).eqNullSafe(F.col("__language")) & F.col(source).eqNullSafe(F.col("__source")), "left")
    inside = [rate.between(F.col(f"limits.{name}_low"), F.col(f"limits.{name}_high")) for name, rate in _rates().items()]
    within = F.coalesce(inside[0] & inside[1] & inside[2] & inside[3], F.lit(True))
    return joined.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & within).select(*rows.columns, "base_failed", "kept")
