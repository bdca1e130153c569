"""Token-id files: one zstandard frame per document and a seek table at the end.

A file is a chain of independent frames, so a reader decompresses only the
documents it asks for.  The layout is the public seekable zstandard format:

* one frame per document with its ids, as little-endian unsigned 16-bit
  integers (32-bit if the vocabulary is larger than 65,536);
* a skippable frame with the document ids and the width of a token id;
* the seek table, again a skippable frame: compressed size, decompressed size
  and checksum (low half of the XXH64 hash) of each frame, then the number of
  frames, a descriptor byte and a magic number.

Documents are split over files by ranges of their id.  A file's name contains a
fresh random part and only the files listed in the manifest count, so a task
that is lost or run twice leaves no wrong data behind.
"""

from __future__ import annotations

import math
import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import unquote

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..session import work_root
from .common import read_table, save_table, text_or_empty, text_runs, tokenizer_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
SKIPPABLE = 0x184D2A5E
SEEK_TABLE = 0x8F92EAB1
CACHED_PIECES = 350_000
LEARNED_AT_ONCE = 4_000  # the library's own results are far larger than the ids in them
ROWS_AT_ONCE = 500  # rows of a batch held as Python strings at a time
ROWS_PER_FILE = 50_000
BYTES_PER_FILE = 256 << 20
NULL_ID = -(1 << 63)  # stands for a null document id

class Encoder:
    """Encodes texts with the ``tokenizers`` library, each distinct piece once.

    No token of this byte-level vocabulary reaches over a single blank between
    two other signs, except that a piece's first token takes in the blank
    before it.  So the pieces between blanks are encoded apart, many in one
    call, and texts are put together from them.  Texts where a blank touches
    other white space are encoded whole.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True  # their strings are ordinary text here
        size = self.tokenizer.get_vocab_size()
        self.dtype = np.dtype("<u4" if size > 1 << 16 else "<u2")
        blank = self.tokenizer.id_to_token(self.tokenizer.encode(" ").ids[0])
        self.starts_piece = np.array([(self.tokenizer.id_to_token(i) or "").startswith(blank)
                                      for i in range(size)])
        self.known: dict[str, bytes] = {}
        self.met_again: set[str] = set()

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids,
                        self.dtype).tobytes()

    def _learn(self, new: list[str]) -> None:
        groups = [new[i:i + 200] for i in range(0, len(new), 200)]
        width = self.dtype.itemsize
        for group, found in zip(groups, self.tokenizer.encode_batch_fast(
                ["".join([" " + p for p in g]) for g in groups], add_special_tokens=False)):
            ids = np.array(found.ids, self.dtype)
            data = ids.tobytes()
            at = (np.flatnonzero(self.starts_piece[ids]) * width).tolist()
            for piece, a, b in zip(group, at, [*at[1:], len(data)], strict=True):
                self.known[piece] = data[a:b]

    def _forget(self) -> None:
        """Drop the pieces that only one run of texts had: most are never met again."""
        kept = {p: self.known[p] for p in self.met_again if p in self.known}
        self.known = kept if len(kept) <= CACHED_PIECES // 2 else {}
        self.met_again = set()

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text, as little-endian integers of ``dtype``."""
        for run in text_runs(texts):
            yield from self._encode_run(run)

    def _encode_run(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > CACHED_PIECES:
            self._forget()
        split = [t.split(" ") for t in texts]
        pieces = {p for s in split for p in s[1:]}
        new = pieces.difference(self.known)
        self.met_again |= pieces - new
        loose = {p for p in new if not p or p[0].isspace() or p[-1].isspace()}
        fresh = list(new - loose)
        for at in range(0, len(fresh), LEARNED_AT_ONCE):
            self._learn(fresh[at:at + LEARNED_AT_ONCE])
        out = []
        for text, (first, *rest) in zip(texts, split):
            if first[-1:].isspace() or loose and not loose.isdisjoint(rest):
                out.append(self._whole(text))
            else:
                out.append(self._whole(first) + b"".join(map(self.known.__getitem__, rest)))
        return out


class TokenFileWriter:
    """Writes documents in order to an open binary stream."""

    def __init__(self, stream, dtype: np.dtype):
        self.stream, self.dtype = stream, dtype
        self.compressor = zstandard.ZstdCompressor(level=3)
        self.doc_ids: list[int] = []
        self.entries: list[tuple[int, int, int]] = []
        self.tokens = 0

    def add(self, doc_id: int, data: bytes) -> None:
        """Add a document; ``data`` holds its ids as integers of ``dtype``."""
        frame = self.compressor.compress(data)
        self.stream.write(frame)
        self.doc_ids.append(doc_id)
        self.entries.append((len(frame), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))
        self.tokens += len(data) // self.dtype.itemsize

    def finish(self) -> None:
        names = struct.pack("<B", self.dtype.itemsize) + np.array(self.doc_ids, "<i8").tobytes()
        self.stream.write(struct.pack("<II", SKIPPABLE, len(names)) + names)
        table = (np.array(self.entries, "<u4").reshape(-1, 3).tobytes()
                 + struct.pack("<IBI", len(self.entries), 0x80, SEEK_TABLE))
        self.stream.write(struct.pack("<II", SKIPPABLE, len(table)) + table)


class TokenFileReader:
    """Reads the documents of one token file from a seekable binary stream."""

    def __init__(self, stream, size: int):
        self.stream = stream
        count, _, magic = struct.unpack("<IBI", self._read(size - 9, 9))
        if magic != SEEK_TABLE:
            raise ValueError("not a token file: the seek table is missing")
        table = self._read(size - 9 - 12 * count, 12 * count)
        self.entries = np.frombuffer(table, "<u4").reshape(-1, 3)
        self.offsets = np.r_[0, np.cumsum(self.entries[:, 0], dtype=np.int64)]
        names = self._read(int(self.offsets[-1]) + 8, 1 + 8 * count)
        self.dtype = "<u4" if names[0] == 4 else "<u2"
        self.doc_ids = np.frombuffer(names, "<i8", offset=1)
        self.lengths = self.entries[:, 1] // np.dtype(self.dtype).itemsize

    def _read(self, at: int, size: int) -> bytes:
        self.stream.seek(at)
        return self.stream.read(size)

    def document(self, number: int) -> np.ndarray:
        """The token ids of the file's document ``number``, counted from 0."""
        packed, size, checksum = (int(x) for x in self.entries[number])
        data = zstandard.ZstdDecompressor().decompress(
            self._read(int(self.offsets[number]), packed), max_output_size=max(size, 1))
        if len(data) != size or xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != checksum:
            raise ValueError(f"document {number} is damaged")
        return np.frombuffer(data, self.dtype)

    def find(self, doc_id: int) -> list[int]:
        """Numbers of the documents with this id."""
        lo, hi = np.searchsorted(self.doc_ids, [doc_id, doc_id + 1])
        return list(range(lo, hi))


def shared_uri(spark: SparkSession, path: str) -> str:
    """``path`` as Spark resolves it: one without a scheme is on the default file system."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    default = hadoop.FileSystem.getDefaultUri(spark.sparkContext._jsc.hadoopConfiguration())
    return str(hadoop.Path(path).makeQualified(default, hadoop.Path("/")).toUri())


def open_folder(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """File system and path of a folder given by its full URI."""
    if uri.startswith("file:"):
        return arrow_fs.LocalFileSystem(), unquote(re.sub("^file:/*", "/", uri))
    return arrow_fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str | None = None,
                      doc_id: str = "doc_id", text: str = "text", end_id: int = END_ID,
                      rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Encode ``docs`` into token files in ascending id order; return their manifest.

    The manifest has ``folder``, ``file``, ``n_docs``, ``n_tokens`` and
    ``start``, the number of tokens in all files before.  Each document ends
    with ``end_id``.  A null text is an empty document; null ids come first;
    rows that share an id stand next to each other.  A file holds about
    ``rows_per_file`` documents, fewer if their texts are long: large files repeat fewer
    words, and each distinct word of a file is encoded once.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = f.read()
    folder = shared_uri(docs.sparkSession,
                        folder or f"{work_root(docs.sparkSession)}/tokens/{uuid.uuid4().hex}")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer = Encoder(tokenizer_json), None
        end = np.array([end_id], encoder.dtype).tobytes()
        system, path = open_folder(folder)
        name = f"{uuid.uuid4().hex}.tokens.zst"
        for batch in (b.slice(at, ROWS_AT_ONCE) for b in batches
                      for at in range(0, b.num_rows, ROWS_AT_ONCE)):
            if writer is None:
                system.create_dir(path, recursive=True)
                writer = TokenFileWriter(system.open_output_stream(
                    f"{path}/{name}", compression=None), encoder.dtype)
            for key, data in zip(batch["doc_id"].to_pylist(),
                                 encoder.encode(batch["text"].to_pylist())):
                writer.add(key, data + end)
        if writer is not None:
            writer.finish()
            writer.stream.close()
            yield pa.RecordBatch.from_pydict({
                "folder": [folder], "file": [name], "first_id": [writer.doc_ids[0]],
                "last_id": [writer.doc_ids[-1]], "n_docs": [len(writer.doc_ids)],
                "n_tokens": [writer.tokens]})

    key = F.coalesce(F.col(doc_id).cast("long"), F.lit(NULL_ID)).alias("doc_id")
    rows = docs.select(key, text_or_empty(text).alias("text"))
    n_rows, n_bytes = rows.agg(F.count(F.lit(1)), F.coalesce(
        F.sum(F.octet_length("text")), F.lit(0))).first()
    n_files = max(math.ceil(n_rows / rows_per_file), math.ceil(n_bytes / BYTES_PER_FILE),
                  docs.sparkSession.sparkContext.defaultParallelism)
    files = save_table(rows.repartitionByRange(n_files, "doc_id").sortWithinPartitions("doc_id").mapInArrow(
        write, "folder string, file string, first_id long, last_id long, n_docs long, n_tokens long"))
    before = Window.orderBy("first_id", "last_id", "file").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Every document of the files: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the tokens of all documents before; the checksum covers
    the ids as little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                system, path = open_folder(row.folder)
                with system.open_input_file(f"{path}/{row.file}") as stream:
                    reader = TokenFileReader(stream, stream.size())
                    sums = [zlib.crc32(reader.document(i).astype("<u4").tobytes())
                            for i in range(len(reader.doc_ids))]
                    lengths = reader.lengths.astype(np.int64)
                    yield pd.DataFrame({
                        "doc_id": reader.doc_ids,
                        "start": row.start + np.cumsum(lengths) - lengths,
                        "n_tokens": lengths, "ids_crc32": sums})

    # A stated number of partitions: adaptive execution would put all files into one task,
    # since it sees only the few bytes of their names.
    files = manifest.select("folder", "file", "start").repartition(max(manifest.count(), 1))
    rows = files.mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
    return rows.withColumn("doc_id", F.nullif("doc_id", F.lit(NULL_ID)))


def document_token_files(spark: SparkSession, base: str,
                         tokenizers: str | None = None) -> DataFrame:
    """Encode all documents into token files and list them as read back from the files."""
    path = os.path.join(tokenizer_folder(tokenizers), TOKENIZER_FILE)
    return read_token_files(write_token_files(read_table(spark, base, "documents"), path))
