"""Token ids in binary files that give quick access to single documents.

A folder holds one zstandard dictionary, trained on serialized id arrays, and shards::

    header   magic, SHA-256 of the dictionary, bytes an id
    frames   one zstandard frame a document, in ascending id order
    index    document id, whether it is null, place and length of the frame, number of ids
    footer   place of the index, number of documents, magic

``manifest`` in the folder is a Parquet table of the shards with the ids before each.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
import zlib
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from returnscope.llm.storage import open_filesystem, saved
from returnscope.llm.tokens import id_encoder, read_definition

MAGIC = b"TOKDOCS1"
HEADER, FOOTER = "<8s32sB", "<QQ8s"
INDEX = np.dtype([("id", "<i8"), ("null", "u1"), ("at", "<u8"), ("size", "<u4"), ("tokens", "<u8")])


def train_dictionary(samples: list[bytes], size: int) -> bytes:
    """A zstandard dictionary; of too few samples, their bytes themselves."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


@lru_cache(maxsize=1)
def _codec(dictionary: bytes) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdDecompressor]:
    shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(level=1, dict_data=shared), zstandard.ZstdDecompressor(dict_data=shared)


class Shard:
    """Reads one shard; a document costs one short range read."""

    def __init__(self, uri: str, dictionary: bytes) -> None:
        files, path = open_filesystem(uri)
        self.file = files.open_input_file(path)
        magic, digest, self.width = struct.unpack(HEADER, self.file.read_at(struct.calcsize(HEADER), 0))
        size = struct.calcsize(FOOTER)
        at, count, end = struct.unpack(FOOTER, self.file.read_at(size, self.file.size() - size))
        if (magic, end) != (MAGIC, MAGIC) or digest != hashlib.sha256(dictionary).digest():
            raise ValueError(f"{uri} is damaged or needs another dictionary")
        self.index = np.frombuffer(self.file.read_at(count * INDEX.itemsize, at), INDEX)
        self.decode = _codec(dictionary)[1].decompress

    def ids(self, k: int) -> np.ndarray:
        """The ids of the shard's k-th document."""
        frame = self.file.read_at(int(self.index["size"][k]), int(self.index["at"][k]))
        return np.frombuffer(self.decode(frame), f"<u{self.width}")


def write_token_files(
    documents: DataFrame,
    id_col: str,
    text_col: str,
    tokenizer: str,
    folder: str,
    *,
    end_id: int,
    shard_documents: int = 10_000,
    sample_documents: int = 1_000,
    dictionary_bytes: int = 65_536,
) -> None:
    """Encode every document, append ``end_id`` and write the files to a new ``folder``.

    The dictionary is trained on ``sample_documents`` documents at most, chosen by a hash. Null and
    empty texts hold the end id alone, null ids come first, and repeated rows are all written.
    """
    spark = documents.sparkSession
    definition = spark.sparkContext.broadcast(read_definition(tokenizer))
    end = end_id.to_bytes(4, "little")
    rows = documents.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    count = rows.count()
    steps = [k * shard_documents / count for k in range(1, -(-count // shard_documents))]
    bounds = np.array(rows.stat.approxQuantile("id", steps, 0.1 / (len(steps) + 1)) if steps else [])
    width = 2 if id_encoder(definition.value).tokenizer.get_vocab_size() <= 1 << 16 else 4

    def serialized(text: str | None) -> tuple[bytes, bytes]:
        ids = id_encoder(definition.value)(text) + end
        return ids, ids if width == 4 else np.frombuffer(ids, "<u4").astype("<u2").tobytes()

    @F.pandas_udf("binary")
    def sample(texts: pd.Series) -> pd.Series:
        return pd.Series([serialized(t)[1] for t in texts])

    # Saved first, as Spark sorts the whole table for a limit below a Python function.
    chosen = saved(rows.orderBy(F.xxhash64("id"), "id").limit(sample_documents))
    trained = train_dictionary([bytes(r.ids) for r in chosen.select(sample("text").alias("ids")).collect()], dictionary_bytes)
    files, path = open_filesystem(folder)
    files.create_dir(path, recursive=True)
    with files.open_output_stream(f"{path}/dictionary") as file:
        file.write(trained)
    dictionary = spark.sparkContext.broadcast(trained)

    def encode(batches):
        compress = _codec(dictionary.value)[0].compress
        for batch in batches:
            tokens, packed = [], []
            for text in batch.column("text").to_pylist():
                ids, short = serialized(text)
                tokens.append(len(ids) // 4)
                packed.append(compress(short))
            # Rounded ids are good enough to find the shard, not to be written.
            rounded = batch.column("id").cast(pa.float64(), safe=False).fill_null(-np.inf).to_numpy(zero_copy_only=False)
            shard = np.searchsorted(bounds, rounded, side="right").astype(np.int32)
            columns = [pa.array(shard), batch.column("id"), pa.array(tokens, pa.int64()), pa.array(packed, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["shard", "id", "tokens", "frame"])

    def write(batches):
        shard, file, index, name = None, None, [], ""

        def close():
            at = file.tell()
            file.write(np.array(index, INDEX).tobytes() + struct.pack(FOOTER, at, len(index), MAGIC))
            file.close()
            columns = [pa.array([shard], pa.int32()), pa.array([name]), pa.array([sum(x[4] for x in index)], pa.int64())]
            return pa.RecordBatch.from_arrays(columns, ["shard", "file", "tokens"])

        for batch in batches:
            for own, doc, tokens, frame in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if own != shard:
                    if file:
                        yield close()
                    shard, index, name = own, [], f"shard-{own:08d}-{uuid.uuid4().hex}"
                    file = open_filesystem(f"{folder}/{name}")[0].open_output_stream(f"{path}/{name}")
                    file.write(struct.pack(HEADER, MAGIC, hashlib.sha256(dictionary.value).digest(), width))
                index.append((doc or 0, doc is None, file.tell(), len(frame), tokens))
                file.write(frame)
        if file:
            yield close()

    frames = rows.mapInArrow(encode, "shard int, id bigint, tokens bigint, frame binary")
    ordered = frames.repartitionById(len(steps) + 1, F.col("shard")).sortWithinPartitions("shard", F.col("id").asc_nulls_first(), "frame")
    ordered.mapInArrow(write, "shard int, file string, tokens bigint").write.parquet(f"{folder}/shards")
    before = F.coalesce(F.sum("tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    spark.read.parquet(f"{folder}/shards").withColumn("start", before).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str, *, with_ids: bool = False) -> DataFrame:
    """``id``, ``start``, ``n_tokens``, ``ids_crc32`` and, if asked for, ``ids`` of every document in the files."""
    shards = spark.read.parquet(f"{folder}/manifest")
    files, path = open_filesystem(folder)
    dictionary = spark.sparkContext.broadcast(files.open_input_file(f"{path}/dictionary").read())

    def read(frames):
        for frame in frames:
            for name, start in zip(frame["file"], frame["start"], strict=True):
                shard = Shard(f"{folder}/{name}", dictionary.value)
                starts = start + np.cumsum(shard.index["tokens"]).astype(np.int64) - shard.index["tokens"].astype(np.int64)
                for at in range(0, len(starts), 1000):
                    part = shard.index[at : at + 1000]
                    ids = [shard.ids(k).astype("<u4") for k in range(at, at + len(part))]
                    out = pd.DataFrame(
                        {
                            "id": pd.Series(part["id"], dtype="Int64").mask(part["null"] == 1),
                            "start": starts[at : at + 1000],
                            "n_tokens": [len(x) for x in ids],
                            "ids_crc32": [zlib.crc32(x.tobytes()) for x in ids],
                        }
                    )
                    yield out.assign(ids=[x.astype(np.int64) for x in ids]) if with_ids else out

    schema = "id bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + ", ids array<bigint>" * with_ids
    return shards.select("file", "start").repartition(max(1, shards.count())).mapInPandas(read, schema)


def read_document(spark: SparkSession, folder: str, doc_id: int) -> np.ndarray | None:
    """The ids of one document by range reads; None if the files have no such document."""
    files, path = open_filesystem(folder)
    dictionary = files.open_input_file(f"{path}/dictionary").read()
    for row in spark.read.parquet(f"{folder}/manifest").orderBy("shard").toLocalIterator():
        shard = Shard(f"{folder}/{row.file}", dictionary)
        own = ((shard.index["id"] == doc_id) & (shard.index["null"] == 0)).nonzero()[0]
        if len(own):
            return shard.ids(int(own[0]))
    return None
