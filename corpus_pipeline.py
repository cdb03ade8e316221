"""From raw documents to packed training sequences, in five stages.

Every stage takes ``(spark, docs, folder)`` and returns a DataFrame. ``run`` writes each
result as Parquet in the shared folder and hands it to the next stage.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from returnscope.llm import language, mixing, packing, quality, simhash
from returnscope.llm.storage import stored


#: Columns that the stages use by name.
USED = ("doc_id", "text", "lang", "source", "mix_slot")


def _apart(docs: DataFrame) -> tuple[DataFrame, list[Column]]:
    """The documents with neutral names for all columns that no stage uses, and the columns under their own names.

    So no column of the documents meets one that an operator adds.
    """
    names = {c: f"__other_{k}" for k, c in enumerate(docs.columns) if c not in USED}
    return docs.withColumnsRenamed(names), [F.col(names.get(c, c)).alias(c) for c in docs.columns]


def identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without a letter and give documents without a language the predicted one.

    The quality rules then judge them by the limits of that language. A text in a language that no label names stays as well.
    """
    model = language.train(docs.where(language.teaches("doc_id")), "doc_id", "text", "lang")
    rows, own = _apart(docs)
    found = rows.withColumn("__found", language.identify(F.col("text"), model, spark))
    found = found.withColumn("lang", F.coalesce("lang", "__found.lang_pred"))
    return found.where(F.col("__found.lang_pred") != language.UNKNOWN).select(*own)


def sound(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that pass the quality rules of their language and source."""
    rows, own = _apart(docs)
    measured = stored(quality.measured(rows, "text"), "measured-documents")
    return quality.judged(measured, "lang", "source").where("kept").select(*own)


def distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep exactly one document of every near-duplicate group: the one with the smallest id.

    Null ids come last, and of different texts with the same id each is a document of its own.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.md5(F.coalesce("text", F.lit(""))).alias("digest"))
    keyed = docs.withColumn("__key", key)
    groups = simhash.near_duplicates(keyed, "__key", "text", words=4, max_bits=4)
    leaders = groups.select(F.col("component_id").alias("__key")).distinct()
    return keyed.dropDuplicates(["__key"]).join(leaders, "__key", "left_semi").select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put all documents in the order of a mixture that favours small sources, and write their place to ``mix_slot``."""
    rows, own = _apart(docs.drop("mix_slot"))
    return mixing.mixed(rows, "doc_id", "text", "source").orderBy("mix_slot", "doc_id").select(*own, "mix_slot")


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens. Read by ``sequence_id``, these follow the mixture."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.token_pieces(docs, "doc_id", "text", tokenizer, keep=["mix_slot"])
    return packing.pack(pieces, "doc_id", slot_col="mix_slot")


STAGES = [
    ("language ID", identified),
    ("quality rules", sound),
    ("SimHash near-duplicates", distinct),
    ("source mixing", mixed),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return docs
