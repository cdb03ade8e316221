"""Finding licence statements with a trained paragraph classifier.

A multinomial logistic regression over sparse word n-grams names the licence family of a
paragraph or calls it unknown. Its threshold is calibrated on paragraphs held back from
training, and a prediction counts only if the paragraph holds a template of that family.
A statement may be wrapped over several lines.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from returnscope.llm.storage import saved

#: Usual wording by which each family is granted.
TEMPLATES = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0", "released under the Apache License 2.0", "under the terms of the Apache License", "distributed under the Apache License"),
    "MIT": ("Released under the MIT License", "licensed under the MIT License", "Permission is hereby granted, free of charge, to any person obtaining a copy", "distributed under the MIT License", "available under the MIT License"),
    "BSD": ("licensed under the BSD License", "Redistribution and use in source and binary forms, with or without modification, are permitted", "released under the BSD License", "distributed under the BSD License"),
    "ISC": ("licensed under the ISC License", "Permission to use, copy, modify, and/or distribute this software for any purpose", "released under the ISC License", "distributed under the ISC License"),
    "GPL-2.0": ("licensed under the GNU General Public License, version 2", "terms of the GNU General Public License version 2", "terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of the License"),
    "GPL-3.0": ("licensed under the GNU General Public License, version 3", "terms of the GNU General Public License version 3", "terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    "LGPL": ("licensed under the GNU Lesser General Public License", "terms of the GNU Lesser General Public License", "terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    "AGPL-3.0": ("licensed under the GNU Affero General Public License", "terms of the GNU Affero General Public License", "terms of the GNU Affero General Public License as published by the Free Software Foundation"),
    "MPL-2.0": ("subject to the terms of the Mozilla Public License", "licensed under the Mozilla Public License"),
    "CC0-1.0": ("dedicated to the public domain under CC0", "licensed under CC0 1.0 Universal", "dedicated all copyright and related and neighboring rights to this software to the public domain worldwide"),
    "CC-BY-4.0": ("Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
}
#: Sentences that speak of licences without granting one.
OTHER = (
    "A driving license is required for this job", "The license fee is due every year", "He lost his fishing licence last summer",
    "Permission to enter was refused at the gate", "The general public was invited to the opening", "All rights reserved",
    "Copyright law protects authors and their heirs", "The software needs a license key to start", "Redistribution of income is a matter of policy",
    "She studied at MIT before joining the firm", "The apache helicopter landed at noon", "Please read the license agreement before you install",
)
#: Text around a statement in the training rows; the bar stands for the statement.
AROUND = (
    "|", "This work is |", "This file is | .", "Copyright 2020 the authors . |", "| See the file LICENSE for details .", "The code is | unless stated otherwise .",
    "This program is free software : you can redistribute it and/or modify it under the | , or ( at your option ) any later version .",
    "| provided that the following conditions are met : redistributions of source code must retain the above copyright notice , this list of conditions and the following disclaimer .",
    "| . This program is distributed in the hope that it will be useful , but without any warranty .",
)
#: Every template has one of these words, so other paragraphs cannot be confirmed.
CUE = r"(?i)licen[sc]e|permission|redistribution|public domain"
FAMILIES = ("unknown", *TEMPLATES)
SHINGLE, SIMILARITY = 5, 0.8
#: Lines over which a statement may be wrapped.
SPAN = 6


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.regexp_replace(F.lower(text), r"[^a-z0-9.+-]+|\.(?![a-z0-9])", " "), " +"), "")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, even where ``use`` needs it in a function over array elements."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _shingles(words: Column) -> Column:
    starts = lambda w: F.sequence(F.lit(1), F.greatest(F.size(w) - SHINGLE + 1, F.lit(1)))
    return _once(words, lambda w: F.array_distinct(F.transform(starts(w), lambda i: F.array_join(F.slice(w, i, SHINGLE), " "))))


def _literals(values) -> Column:
    return F.array(*map(F.lit, values))


def train(paragraphs: DataFrame, *, sample: int = 500) -> tuple[PipelineModel, float]:
    """Fit on the templates, ``OTHER`` and at most ``sample`` paragraphs (column ``text``) without a cue.

    Returns the model and the least probability at which a family is believed: above all that the half
    of the other paragraphs held back from training reaches.
    """
    spark = paragraphs.sparkSession
    told = [(float(FAMILIES.index(k)), t) for k, v in TEMPLATES.items() for t in v] + [(0.0, t) for t in OTHER]
    rows = spark.range(1).select(F.inline(F.array(*[F.struct(F.lit(k).alias("label"), F.lit(t).alias("t")) for k, t in told])))
    rows = rows.withColumn("around", F.explode(_literals(AROUND))).select("label", F.expr("replace(around, '|', t)").alias("text"))
    # Saved first, as Spark sorts all paragraphs for a limit in the middle of a plan.
    plain = saved(paragraphs.where(F.length("text") > 0).select("text").orderBy(F.xxhash64("text"), "text").limit(sample))
    rows = rows.union(plain.select(F.lit(0.0), "text")).select("label", _words(F.col("text")).alias("words"))
    rows = rows.withColumn("held", (F.col("label") == 0) & (F.pmod(F.xxhash64("words"), F.lit(2)) == 0)).coalesce(1).cache()
    stages = [
        NGram(n=2, inputCol="words", outputCol="pairs"),
        HashingTF(inputCol="words", outputCol="tf1", numFeatures=1 << 12, binary=True),
        HashingTF(inputCol="pairs", outputCol="tf2", numFeatures=1 << 12, binary=True),
        VectorAssembler(inputCols=["tf1", "tf2"], outputCol="features"),
        LogisticRegression(family="multinomial", regParam=1e-3, maxIter=60),
    ]
    model = Pipeline(stages=stages).fit(rows.where("not held"))
    wrong = F.array_max(F.slice(vector_to_array("probability"), 2, len(FAMILIES) - 1))
    reached = model.transform(rows.where("held")).agg(F.max(wrong)).first()[0]
    rows.unpersist()
    return model, min(0.9, max(0.5, reached or 0.0))


def _template_shingles(spark: SparkSession) -> dict[str, Column]:
    """The shingles of each family's templates as constants, as Spark would work them out again for every row."""
    found = spark.range(1).select(*[F.array(*[_shingles(_words(F.lit(t))) for t in v]) for v in TEMPLATES.values()]).first()
    return {k: F.array(*map(_literals, shingles)) for k, shingles in zip(TEMPLATES, found)}


def _passages(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every line near a cue, the ``passage`` that begins with it and the ``rest`` of that passage; a blank line ends a passage."""

    def near_cues(lines: Column) -> Column:
        near = lambda cues: F.filter(F.sequence(F.lit(0), F.size(lines) - 1), lambda i: F.array_contains(F.slice(cues, i + 1, SPAN), True))
        passage = lambda i: F.regexp_replace(F.array_join(F.slice(lines, i + 1, SPAN), "\n"), r"(?s)\n[ \t\r]*(\n.*|$)", "")
        starts = _once(F.transform(lines, lambda x: x.rlike(CUE)), near)
        return F.transform(starts, lambda i: F.struct(i.alias("paragraph"), F.get(lines, i).alias("line"), passage(i).alias("passage")))

    texts = documents.where(F.col(text_col).rlike(CUE)).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = texts.select("id", F.explode(_once(F.split("text", "\n"), near_cues)).alias("x"))
    return found.select("id", "x.*").withColumn("rest", F.regexp_replace("passage", r"^[^\n]*\n?", ""))


def license_statements(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row a licence statement: ``id_col``, ``paragraph`` (number from 0 of its first line), ``license``, ``probability``, ``similarity``, ``statement``.

    ``similarity`` is the share of a template's five-word shingles that the statement holds, at least 0.8.
    A statement is a single line or, if no line holds a template, up to six lines without a blank one
    between them. Null and empty texts have no statement; repeated rows have theirs each time.
    """
    # Of texts with a cue, a line without one may still belong to a statement.
    plain = documents.where(~F.col(text_col).rlike(CUE))
    model, least = train(plain.select(F.explode(F.split(text_col, "\n")).alias("text")))
    templates = _template_shingles(documents.sparkSession)
    known = F.create_map(*[c for k, v in templates.items() for c in (F.lit(k), v)])
    every, any_of = F.concat(*templates.values()), F.array_distinct(F.flatten(F.concat(*templates.values())))
    share = lambda shingles: lambda t: F.size(F.array_intersect(t, shingles)) / F.size(t)
    # Most lines share no shingle with any template.
    holds = lambda shingles: _once(F.array_intersect(shingles, any_of), lambda s: (F.size(s) > 0) & F.exists(every, lambda t: share(s)(t) >= SIMILARITY))
    shingled = _passages(documents, id_col, text_col).withColumns({f"{c}_shingles": _shingles(_words(F.col(c))) for c in ("line", "passage", "rest")})
    held = shingled.where(holds(F.col("passage_shingles"))).withColumn("whole", holds(F.col("line_shingles")))
    chosen = held.select(
        "id",
        "paragraph",
        "whole",
        "rest_shingles",
        F.when(F.col("whole"), F.col("line")).otherwise(F.col("passage")).alias("statement"),
        F.when(F.col("whole"), F.col("line_shingles")).otherwise(F.col("passage_shingles")).alias("shingles"),
    )
    named = model.transform(chosen.withColumn("words", _words(F.col("statement")))).select(
        *chosen.columns,
        F.get(_literals(FAMILIES), F.col("prediction").cast("int")).alias("license"),
        F.array_max(vector_to_array("probability")).alias("probability"),
    )
    best = lambda shingles: _once(F.col(shingles), lambda s: F.array_max(F.transform(F.element_at(known, F.col("license")), share(s))))
    believed = named.where((F.col("license") != "unknown") & (F.col("probability") >= least)).withColumn("similarity", best("shingles"))
    # A wrapped statement begins with the last line that it cannot do without.
    begins = F.col("whole") | (best("rest_shingles") < SIMILARITY)
    return believed.where((F.col("similarity") >= SIMILARITY) & begins).select(
        F.col("id").alias(id_col), "paragraph", "license", "probability", "similarity", "statement"
    )
