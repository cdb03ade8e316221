"""Web archives in ZIP packages, read by range without extracting them.

A package is a ZIP file with two stored members: ``archive/data.warc.gz``, in which each
WARC record is a gzip member of its own, and ``indexes/index.jsonl`` with the offset and length of
every record. The reader parses the package's central directory, also in its ZIP64 form,
finds where the members begin and reads single records from there.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnscope.llm.storage import open_filesystem, stored

DATA, LINES = "archive/data.warc.gz", "indexes/index.jsonl"
RECORD_ID = "<urn:page:{}>"


def digest(payload: bytes) -> str:
    """SHA-1 of a payload in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record; a revisit (``refers_to`` is set) names the payload's digest and length but does not hold it."""
    body = b"" if refers_to is not None else payload
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": RECORD_ID.format("" if page_id is None else page_id),
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "X-Payload-Length": len(payload),
        "Content-Length": len(body),
    } | ({} if refers_to is None else {"WARC-Refers-To": RECORD_ID.format(refers_to)})
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()) + "\r\n").encode() + body + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and content of a record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[: int(fields["Content-Length"])]


def stored_members(file, size: int) -> dict[str, tuple[int, int]]:
    """Name, place and length of each stored member, from the central directory."""
    tail_at = max(0, size - (1 << 16) - 22)
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP package")
    count, length, at = struct.unpack_from("<HII", tail, end + 10)
    if 0xFFFF == count or 0xFFFFFFFF in (length, at):
        locator = end - 20
        if locator < 0 or tail[locator : locator + 4] != b"PK\x06\x07":
            raise ValueError("the ZIP64 directory is missing")
        (record,) = struct.unpack_from("<Q", tail, locator + 8)
        count, length, at = struct.unpack_from("<QQQ", file.read_at(56, record), 32)
    directory, place, members = file.read_at(length, at), 0, {}
    for _ in range(count):
        flags, method = struct.unpack_from("<HH", directory, place + 8)
        packed, plain, name_size, extra_size, note_size = struct.unpack_from("<IIHHH", directory, place + 20)
        (local,) = struct.unpack_from("<I", directory, place + 42)
        name = directory[place + 46 : place + 46 + name_size].decode("utf-8" if flags & 0x800 else "cp437")
        extra = directory[place + 46 + name_size : place + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, width = struct.unpack_from("<HH", extra)
            if kind == 1:
                wide = iter(struct.unpack_from(f"<{width // 8}Q", extra, 4))
                plain = next(wide) if plain == 0xFFFFFFFF else plain
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                local = next(wide) if local == 0xFFFFFFFF else local
            extra = extra[4 + width :]
        if method == zipfile.ZIP_STORED:
            own_name, own_extra = struct.unpack("<HH", file.read_at(4, local + 26))
            members[name] = (local + 30 + own_name + own_extra, packed)
        place += 46 + name_size + extra_size + note_size
    return members


def read_package(uri: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Every record that the package's index lists, each by one range read."""
    files, path = open_filesystem(uri)
    with files.open_input_file(path) as file:
        members = stored_members(file, file.size())
        data, (at, length) = members[DATA][0], members[LINES]
        for line in file.read_at(length, at).splitlines():
            entry = json.loads(line)
            yield parse_record(gzip.decompress(file.read_at(entry["length"], data + entry["offset"])))


def _repeats(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Digest and first page of every payload of at least ``min_bytes`` bytes that occurs more than once."""
    payloads = pages.select("page_id", F.sha1("payload").alias("sha1"), F.octet_length("payload").alias("size"))
    groups = payloads.where(F.col("size") >= min_bytes).groupBy("sha1", "size").agg(F.count(F.lit(1)).alias("n"), F.min("page_id").alias("first"))
    return stored(groups.where("n > 1 and first is not null").select("sha1", "size", "first"), "repeated-payloads")


def write_packages(
    pages: DataFrame, id_col: str, url_col: str, html_col: str, folder: str, *, min_bytes: int = 0, package_records: int = 20_000
) -> None:
    """Write a record for every row to ZIP packages in a new ``folder`` and list them in its table ``packages``.

    Of equal payloads of at least ``min_bytes`` bytes the one with the smallest id is a response and the
    others are revisits of it; rows that share that id are all responses. A null text is an empty payload.
    """
    rows = pages.select(
        F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload")
    )
    keyed = rows.withColumns({"sha1": F.sha1("payload"), "size": F.octet_length("payload")})
    joined = keyed.join(_repeats(rows, min_bytes), ["sha1", "size"], "left")
    linked = joined.select("page_id", "url", "payload", F.when(F.col("first") < F.coalesce("page_id", F.col("first") + 1), F.col("first")).alias("refers_to"))
    files, path = open_filesystem(folder)
    files.create_dir(path, recursive=True)

    def records(batches):
        for batch in batches:
            for page, url, payload, first in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                yield gzip.compress(warc_record(page, url, payload, first), 5, mtime=0)

    def write(batches):
        left, more = records(batches), True
        while more:
            first = next(left, None)
            if first is None:
                return
            name, lines, at = f"{uuid.uuid4().hex}.wacz", [], 0
            with open_filesystem(folder)[0].open_output_stream(f"{path}/{name}") as out, zipfile.ZipFile(out, "w") as package:
                with package.open(DATA, "w", force_zip64=True) as data:
                    record = first
                    while record is not None:
                        data.write(record)
                        lines.append(json.dumps({"offset": at, "length": len(record)}))
                        at += len(record)
                        record = next(left, None) if len(lines) < package_records else None
                package.writestr(LINES, "\n".join(lines))
            more = len(lines) == package_records
            yield pa.RecordBatch.from_pydict({"file": [name], "records": [len(lines)]})

    linked.mapInArrow(write, "file string, records bigint").write.parquet(f"{folder}/packages")


def read_packages(spark: SparkSession, folder: str, *, with_payload: bool = False) -> DataFrame:
    """Every record of the folder's packages: page, size and digest of the full payload, type and what a revisit refers to."""
    packages = spark.read.parquet(f"{folder}/packages")
    number = lambda x: int(x[len("<urn:page:") : -1]) if x and x != RECORD_ID.format("") else None

    def read(frames):
        for frame in frames:
            for name in frame["file"]:
                rows = []
                for head, payload in read_package(f"{folder}/{name}"):
                    whole = head["WARC-Type"] == "response"
                    rows.append(
                        (
                            number(head["WARC-Record-ID"]),
                            len(payload) if whole else int(head["X-Payload-Length"]),
                            digest(payload) if whole else head["WARC-Payload-Digest"].removeprefix("sha1:"),
                            head["WARC-Type"],
                            number(head.get("WARC-Refers-To")),
                            payload if whole and with_payload else None,
                        )
                    )
                    if len(rows) == 1000:
                        yield table(rows)
                        rows = []
                yield table(rows)

    def table(rows):
        out = pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"], dtype=object)
        return out.astype({"page_id": "Int64", "refers_to": "Int64"})

    schema = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, payload binary"
    found = packages.select("file").repartition(max(1, packages.count())).mapInPandas(read, schema)
    return found if with_payload else found.drop("payload")
