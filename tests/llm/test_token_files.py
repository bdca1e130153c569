import io
import os
import zlib

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from conftest_llm import texts_of
from graphweave.llm import token_files
from graphweave.llm.token_files import (Encoder, TokenFileReader, TokenFileWriter, open_folder,
                                        read_token_files, write_token_files)

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")


@pytest.fixture
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_pieces_encode_like_whole_texts(path, odd_docs):
    whole = Tokenizer.from_file(path)
    texts = [t or "" for t in texts_of(odd_docs).values()]
    texts += ["  two  blanks ", "it's  \n 'tis\t a b 　 c", "a   b", " x", "x ", "\u001c a b",
              "don 't", "1 23 4a", "it's 's 'S's\n's a's, (b). x²! ½. 3rd.\nNew\tline a_b _c_ d__!", "a\nb", "a\u0085 b c"]
    with open(path, encoding="utf-8") as f:
        encoder = Encoder(f.read())
    for text, data in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(data, encoder.dtype).tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_pieces_met_once_are_forgotten_and_common_ones_stay(path, monkeypatch):
    monkeypatch.setattr(token_files, "CACHED_PIECES", 50)
    with open(path, encoding="utf-8") as f:
        encoder = Encoder(f.read())
    whole = Tokenizer.from_file(path)
    for run in range(5):
        text = "a common word " + " ".join(f"rare{run}x{i}" for i in range(40))
        data, = encoder.encode([text])
        assert np.frombuffer(data, encoder.dtype).tolist() == whole.encode(text).ids
        assert len(encoder.known) <= 100 and "common" in encoder.known
    assert "rare0x1" not in encoder.known


def test_files_round_trip(spark, odd_docs, path):
    docs = odd_docs.unionByName(odd_docs.limit(2).withColumn("doc_id", F.lit(None).cast("long")))
    manifest = write_token_files(docs, path)
    rows = read_token_files(manifest).collect()
    assert len(rows) == docs.count()
    whole, texts, start = Tokenizer.from_file(path), texts_of(odd_docs), 0
    for r in sorted(rows, key=lambda r: r["start"]):
        assert r["start"] == start
        start += r["n_tokens"]
        if r["doc_id"] is not None:
            ids = whole.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids + [0]
            assert r["n_tokens"] == len(ids)
            assert r["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
    ids = [r["doc_id"] for r in sorted(rows, key=lambda r: r["start"])]
    assert ids == [None, None, *sorted(texts)]
    file = manifest.filter("n_docs > 0").first()
    system, folder = open_folder(file["folder"])
    with system.open_input_file(f"{folder}/{file['file']}") as stream:
        reader = TokenFileReader(stream, stream.size())
        assert [reader.doc_ids[i] for i in reader.find(int(reader.doc_ids[-1]))] == [reader.doc_ids[-1]]
    assert read_token_files(write_token_files(docs.limit(0), path)).count() == 0


def test_every_file_is_read_in_its_own_task(spark, path):
    manifest = write_token_files(spark.range(400).select(
        F.col("id").alias("doc_id"), F.lit("a few words").alias("text")), path)
    tasks = read_token_files(manifest).select(F.spark_partition_id().alias("task")).distinct()
    assert tasks.count() == manifest.count() > 1


def test_damage_is_noticed_and_other_tools_can_read():
    out = io.BytesIO()
    writer = TokenFileWriter(out, np.dtype("<u4"))
    writer.add(5, np.array([1, 2, 70000], "<u4").tobytes())
    writer.add(6, np.array([9] * 100, "<u4").tobytes())
    writer.finish()
    data = out.getvalue()
    plain = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(data), read_across_frames=True)
    assert np.frombuffer(plain.read(412), "<u4").tolist() == [1, 2, 70000] + [9] * 100
    bad = bytearray(data)
    bad[10] ^= 0x20
    with pytest.raises((ValueError, zstandard.ZstdError)):
        TokenFileReader(io.BytesIO(bytes(bad)), len(bad)).document(0)


def test_plain_paths_are_on_the_default_file_system(spark):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    try:
        conf.set("fs.defaultFS", "hdfs://names:8020")
        assert token_files.shared_uri(spark, "/shared/a") == "hdfs://names:8020/shared/a"
        assert token_files.shared_uri(spark, "s3a://bucket/a") == "s3a://bucket/a"
    finally:
        conf.set("fs.defaultFS", before)
    assert token_files.open_folder(token_files.shared_uri(spark, "/tmp/a b"))[1] == "/tmp/a b"


def test_long_texts_are_spread_over_more_files(spark, path, monkeypatch):
    monkeypatch.setattr(token_files, "BYTES_PER_FILE", 10_000)
    docs = spark.createDataFrame([(i, "long text " * 500) for i in range(40)],
                                 "doc_id long, text string")
    assert token_files.write_token_files(docs, path).count() >= 15
