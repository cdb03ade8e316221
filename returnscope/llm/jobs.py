"""Jobs over the landed tables: each takes ``(spark, folder)`` and returns its digest rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnscope.llm import filter_audit, language, licenses, mixing, packing, quality, simhash, token_counts, token_files, toxicity
from returnscope.llm import vector_codes as codes
from returnscope.llm import vectors, warc
from returnscope.llm.storage import stored
from returnscope.session import new_run_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every embedding among those of its label, at a cosine of 0.93 or more."""
    return vectors.near_duplicate_vectors(_table(spark, folder, "embeddings"), "vec_id", "embedding", "label", min_cosine=0.93)


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: four-word shingles, at most 4 of 64 bits apart."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), "doc_id", "text", words=4, max_bits=4)
    return found.withColumn("fingerprint", simhash.hex_fingerprint(F.col("fingerprint")))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces in as few sequences of at most 2048 tokens as best fit gives."""
    documents = _table(spark, folder, "documents")
    pieces = packing.token_pieces(documents, "doc_id", "text", _tokenizer("byte_bpe_50k.json"), end_id=0, max_tokens=2048)
    return packing.pack(pieces, "doc_id", max_tokens=2048)


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of all documents to compressed token files and list every document as read back."""
    out = new_run_folder(spark, "token-files")
    documents = _table(spark, folder, "documents")
    token_files.write_token_files(documents, "doc_id", "text", _tokenizer("byte_bpe_50k.json"), out, end_id=2)
    return token_files.read_token_files(spark, out).withColumnRenamed("id", "doc_id")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 4096 tokens."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), "doc_id", "text", _tokenizer("piece_bpe_32k.model"), limit=4096)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the labelled ones."""
    documents = _table(spark, folder, "documents")
    model = language.train(documents.where(language.teaches("doc_id")), "doc_id", "text", "lang")
    found = documents.select("doc_id", language.identify(F.col("text"), model, spark).alias("found"))
    return found.select("doc_id", (~language.teaches("doc_id")).alias("held_out"), "found.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of every document and whether it passes the rules of its language and source."""
    documents = _table(spark, folder, "documents").select("doc_id", "lang", "source", "text")
    rows = stored(quality.measured(documents, "text").drop("text"), "quality-measures")
    return quality.judged(rows, "lang", "source").drop("lang", "source")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Block and slot of every document in a mixture that favours small sources."""
    documents = _table(spark, folder, "documents").select("doc_id", "source", "text")
    return mixing.mixed(documents, "doc_id", "text", "source").drop("text")


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and list every record as read back."""
    out = new_run_folder(spark, "web-archives")
    warc.write_packages(_table(spark, folder, "pages"), "page_id", "url", "html", out, min_bytes=0)
    return warc.read_packages(spark, out)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence statement in the documents with its family."""
    return licenses.license_statements(_table(spark, folder, "documents"), "doc_id", "text")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and toxic passages of every document, learned from two thirds of the labelled ones."""
    documents = _table(spark, folder, "documents")
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    held_out = F.coalesce(remainder == 1, F.lit(False))
    model = toxicity.train(documents, _table(spark, folder, "labels").where(~held_out), "doc_id", "text", "toxic")
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity.score_texts(F.col("text"), model, spark).alias("s"))
    return scored.select("doc_id", "held_out", "s.score", (F.col("s.score") >= 0.7).cast("int").alias("predicted"), "s.passages")


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Four-byte code and exact error of every embedding, with codebooks of 256 entries refined over four rounds."""
    return codes.vector_codes(_table(spark, folder, "embeddings"), "vec_id", "embedding", "label", parts=4, entries=256, rounds=4, scale=1024)


def filter_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove in each language, step by step, in every order they could run in."""
    return filter_audit.filter_orders(_table(spark, folder, "documents"), _table(spark, folder, "labels"), "doc_id", "text", "lang")
