"""Packing, token files, token counts and web archives: exact round trips."""

import io
import os
import random
import zipfile
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from returnscope.llm import packing, token_counts, token_files, warc
from returnscope.llm.tokens import IdEncoder, read_definition

ODD = list("ab'sA1 \n\t  \r\x0b\xa0　.,.,!_é日😀▁²\x1c") + ["<|endoftext|>", "<s>", "the", "  ", "\n\n", "don't"]


@pytest.fixture(scope="module")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]


def odd_texts(n, seed):
    draw = random.Random(seed)
    return ["".join(draw.choice(ODD) for _ in range(draw.randint(0, 16))) for _ in range(n)]


def documents(spark):
    texts = [None, "", "word " * 6000, *odd_texts(60, 1)]
    rows = [(i, t, 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], (None, "no id", 1)], "doc_id bigint, text string, start int"), texts


def test_pretokens_give_the_ids_and_counts_of_whole_texts(tokenizers_dir):
    encode = IdEncoder(read_definition(f"{tokenizers_dir}/byte_bpe_50k.json"))
    whole = Tokenizer.from_file(f"{tokenizers_dir}/byte_bpe_50k.json")
    model = read_definition(f"{tokenizers_dir}/piece_bpe_32k.model")
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    for text in odd_texts(4000, 2):
        assert encode(text) == np.array(whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), repr(text)
        assert sum(token_counts.pretoken_lengths(model, token_counts.pretokens(text))) == len(pieces.encode(text)), repr(text)


def test_packing_keeps_every_token_once(spark, tokenizers_dir):
    frame, texts = documents(spark)
    pieces = packing.token_pieces(frame, "doc_id", "text", f"{tokenizers_dir}/byte_bpe_50k.json", end_id=0, max_tokens=64)
    whole = Tokenizer.from_file(f"{tokenizers_dir}/byte_bpe_50k.json")
    for row in pieces.where("doc_id is not null").collect():
        ids = np.array([*whole.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 0], "<u4")
        assert row.ids_crc32 == zlib.crc32(ids[row.start : row.start + row.length].tobytes())
    packed = packing.pack(pieces, "doc_id", max_tokens=64).toPandas().sort_values(["sequence_id", "offset"])
    used = packed.groupby("sequence_id")["length"]
    assert (packed["offset"] == used.cumsum() - packed["length"]).all() and used.sum().max() <= 64
    assert packed["sequence_id"].nunique() <= -(-packed["length"].sum() // 64) + 1
    assert (packed["length"][packed["piece"] > 0] == 64).all() and len(packed[packed["doc_id"] == 5]) == 2
    assert packing.pack(pieces.limit(0), "doc_id").count() == 0


@pytest.mark.parametrize("by", ["residual", "dot"])
def test_every_capacity_binds(by):
    lengths = np.sort(np.random.default_rng(1).integers(1, 60, 500))[::-1]
    bins = packing.best_fit(lengths, np.array([100.0, 4, 5000]), by)
    for b in np.unique(bins):
        own = lengths[bins == b]
        assert own.sum() <= 100 and len(own) <= 4 and (own**2).sum() <= 5000


def test_token_files_round_trip(spark, tokenizers_dir, tmp_path):
    frame, texts = documents(spark)
    name, folder = f"{tokenizers_dir}/byte_bpe_50k.json", f"file://{tmp_path}/ids"
    token_files.write_token_files(frame, "doc_id", "text", name, folder, end_id=2, shard_documents=20, sample_documents=50)
    found = token_files.read_token_files(spark, folder, with_ids=True).toPandas().sort_values("start")
    assert len(found) == len(texts) + 2 and found["id"].isna().iloc[0] and found["id"].dropna().is_monotonic_increasing
    assert (found["start"] == found["n_tokens"].cumsum() - found["n_tokens"]).all()
    whole = Tokenizer.from_file(name)
    for row in found.dropna(subset="id").itertuples():
        ids = [*whole.encode(texts[int(row.id)] or "", add_special_tokens=False).ids, 2]
        assert list(row.ids) == ids and row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
    assert token_files.read_document(spark, folder, 1).tolist() == [2] and token_files.read_document(spark, folder, 999) is None


def test_token_counts_of_rows(spark, tokenizers_dir):
    frame, texts = documents(spark)
    pieces = sentencepiece.SentencePieceProcessor(model_file=f"{tokenizers_dir}/piece_bpe_32k.model")
    counted = token_counts.count_tokens(frame, "doc_id", "text", f"{tokenizers_dir}/piece_bpe_32k.model", limit=100, table_size=5)
    for row in counted.where("doc_id is not null").collect():
        text = texts[row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(pieces.encode(text))) and row.over_limit == (row.n_tokens > 100)


def test_archives_round_trip_with_revisits(spark, tmp_path):
    html = ["<p>a</p>", None, "", "<p>a</p>", "<p>ü\r\n\r\n</p>", "<p>a</p>"]
    rows = [(i, f"http://example.com/{i}", h) for i, h in enumerate(html)] + [(None, None, "<p>a</p>")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    warc.write_packages(pages, "page_id", "url", "html", f"file://{tmp_path}/all", package_records=2)
    found = {r.page_id: r for r in warc.read_packages(spark, f"file://{tmp_path}/all", with_payload=True).collect()}
    assert {i: r.refers_to for i, r in found.items()} == {0: None, 1: None, 2: 1, 3: 0, 4: None, 5: 0, None: 0}
    for i, text in enumerate(html):
        data = (text or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(data), warc.digest(data))
        assert found[i].record_type == ("response" if found[i].refers_to is None else "revisit")
        assert found[i].payload == (data if found[i].refers_to is None else None)
    warc.write_packages(pages, "page_id", "url", "html", f"file://{tmp_path}/long", min_bytes=100)
    assert warc.read_packages(spark, f"file://{tmp_path}/long").where("record_type = 'revisit'").count() == 0


def test_large_ids_stay_exact_beside_nulls(spark, tokenizers_dir, tmp_path):
    big = 2**53 + 1
    ids = {big, big + 1, -big, None}
    frame = spark.createDataFrame([(i, "http://example.com", "same text") for i in ids], "id bigint, url string, text string").coalesce(1)
    name = f"{tokenizers_dir}/byte_bpe_50k.json"
    assert {r.id for r in packing.pack(packing.token_pieces(frame, "id", "text", name), "id").collect()} == ids
    token_files.write_token_files(frame, "id", "text", name, f"file://{tmp_path}/ids", end_id=2, shard_documents=2)
    assert [r.id for r in token_files.read_token_files(spark, f"file://{tmp_path}/ids").orderBy("start").collect()] == [None, -big, big, big + 1]
    assert token_files.read_document(spark, f"file://{tmp_path}/ids", big) is not None
    warc.write_packages(frame.where("id is null or id > 0"), "id", "url", "text", f"file://{tmp_path}/web")
    found = {r.page_id: r.refers_to for r in warc.read_packages(spark, f"file://{tmp_path}/web").collect()}
    assert found == {None: big, big: None, big + 1: big}


def test_zip64_directories(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 2)
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as package:
        for k in range(5):
            package.writestr(f"member-{k}", b"x" * 20 * k)
    data = out.getvalue()
    members = warc.stored_members(pa.PythonFile(io.BytesIO(data), "r"), len(data))
    assert {n: data[at : at + size] for n, (at, size) in members.items()} == {f"member-{k}": b"x" * 20 * k for k in range(5)}
