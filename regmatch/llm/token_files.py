"""Token ids in compact binary files, written and read in parallel.

A file holds the documents of one doc_id range: blocks of ids, then an
index.  Each block is coded by patched frame of reference: the block's
minimum is subtracted, values are packed in as many bits as a percentile
of them needs, and the bits beyond that width go to an exception list.
The index holds the documents' ids and lengths and each block's start, so
any document can be read without decoding the blocks before it.

Layout, all little-endian: blocks; index (doc_ids int64, null flags uint8,
lengths uint32 by document; block starts uint64, first to one past the
last); tail (uint64 documents, uint64 blocks, magic).
"""

from __future__ import annotations

import io
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regmatch.llm.tokens import word_encoder
from regmatch.llm.workspace import saved
from regmatch.session import ship_package
from regmatch.sources.workspace import job_dir

MAGIC = b"PFOR-1\0\0"
TAIL = struct.Struct("<QQ8s")
HEAD = struct.Struct("<IIBI")  # values, minimum, width in bits, exceptions
BLOCK = 8192
PERCENTILE = 90


def encode_block(ids: np.ndarray, percentile: float = PERCENTILE) -> bytes:
    """One block of unsigned 32-bit ids."""
    low = int(ids.min()) if len(ids) else 0
    rest = ids.astype(np.int64) - low
    width = int(np.percentile(rest, percentile, method="higher")).bit_length() if len(ids) else 0
    odd = np.flatnonzero(rest >> width)
    bits = (rest[:, None] >> np.arange(width) & 1).astype(np.uint8)
    return b"".join([HEAD.pack(len(ids), low, width, len(odd)), np.packbits(bits, bitorder="little").tobytes(),
                     odd.astype("<u4").tobytes(), (rest[odd] >> width).astype("<u4").tobytes()])


def decode_block(data: bytes) -> np.ndarray:
    """The ids of a block."""
    n, low, width, odd = HEAD.unpack_from(data)
    at = HEAD.size
    packed = np.frombuffer(data, np.uint8, -(-n * width // 8), at)
    bits = np.unpackbits(packed, count=n * width, bitorder="little").reshape(n, width)
    ids = bits @ (1 << np.arange(width, dtype=np.int64)) + low
    at += len(packed)
    where, above = np.frombuffer(data, "<u4", odd, at), np.frombuffer(data, "<u4", odd, at + 4 * odd)
    ids[where] += above.astype(np.int64) << width
    return ids.astype("<u4")


class TokenFileWriter:
    """Adds documents to a binary file block by block."""

    def __init__(self, out: io.RawIOBase, block: int = BLOCK):
        self.out, self.block, self.rest, self.at = out, block, b"", 0
        self.doc_ids: list[int | None] = []
        self.lengths: list[int] = []
        self.starts: list[int] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.doc_ids.append(doc_id)
        self.lengths.append(len(ids) // 4)
        self.rest += ids
        if len(self.rest) >= 4 * self.block:
            cut = len(self.rest) // (4 * self.block) * 4 * self.block
            for at in range(0, cut, 4 * self.block):
                self._write(self.rest[at:at + 4 * self.block])
            self.rest = self.rest[cut:]

    def _write(self, ids: bytes) -> None:
        self.starts.append(self.at)
        self.at += self.out.write(encode_block(np.frombuffer(ids, "<u4")))

    def close(self) -> None:
        if self.rest:
            self._write(self.rest)
        null = np.array([i is None for i in self.doc_ids], np.uint8)
        self.out.write(np.array([i or 0 for i in self.doc_ids], "<i8").tobytes() + null.tobytes()
                       + np.array(self.lengths, "<u4").tobytes() + np.array([*self.starts, self.at], "<u8").tobytes()
                       + TAIL.pack(len(self.doc_ids), len(self.starts), MAGIC))


def read_documents(file) -> Iterator[tuple[int | None, bytes]]:
    """``(doc_id, ids)`` of each document, in file order; holds one document and one block at a time."""
    file.seek(file.size() - TAIL.size)
    docs, blocks, magic = TAIL.unpack(file.read(TAIL.size))
    if magic != MAGIC:
        raise ValueError("not a token file")
    index = 13 * docs + 8 * (blocks + 1)
    file.seek(file.size() - TAIL.size - index)
    data = file.read(index)
    doc_ids, null = np.frombuffer(data, "<i8", docs), np.frombuffer(data, np.uint8, docs, 8 * docs)
    lengths, starts = np.frombuffer(data, "<u4", docs, 9 * docs), np.frombuffer(data, "<u8", blocks + 1, 13 * docs)
    file.seek(0)
    sizes, ready = iter(np.diff(starts.astype(np.int64)).tolist()), b""
    for doc_id, missing, length in zip(doc_ids.tolist(), null.tolist(), lengths.tolist()):
        parts, have = [ready], len(ready)
        while have < 4 * length:
            parts.append(decode_block(file.read(next(sizes))).tobytes())
            have += len(parts[-1])
        ready = b"".join(parts)
        yield None if missing else doc_id, ready[:4 * length]
        ready = ready[4 * length:]


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 1) -> DataFrame:
    """Encodes every text, adds ``end_id`` and writes the ids in ascending doc_id order.

    One file per doc_id range (null ids first; rows that share an id in
    order of their text).  Null and empty texts hold the end id alone.
    Returns the manifest, one row per file: ``range_no, path, n_tokens``.
    A file counts only if the manifest names it, so those of failed or
    repeated tasks are never read.
    """
    ship_package(docs.sparkSession)
    end = end_id.to_bytes(4, "little")

    def write(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId()
        store, root = fs.FileSystem.from_uri(folder)
        encoder, total, writer = word_encoder(tokenizer), 0, None
        name = f"ids-{number:06d}-{uuid.uuid4().hex}.pfor"
        for batch in batches:
            if writer is None:
                store.create_dir(root, recursive=True)
                out = store.open_output_stream(f"{root}/{name}")
                writer = TokenFileWriter(out)
            for doc_id, missing, ids in zip(batch["doc_id"], batch["missing"], encoder.encode(batch["text"].tolist())):
                writer.add(None if missing else int(doc_id), ids + end)
                total += len(ids) // 4 + 1
        if writer is not None:
            writer.close()
            out.close()
            yield pd.DataFrame({"range_no": [number], "path": [f"{folder}/{name}"], "n_tokens": [total]})

    ordered = (docs.select(F.coalesce("doc_id", F.lit(0)).cast("long").alias("doc_id"),
                           F.col("doc_id").isNull().alias("missing"), "text")
               .repartitionByRange(F.col("missing").desc(), "doc_id")
               .sortWithinPartitions(F.col("missing").desc(), "doc_id", "text"))
    return saved(ordered.mapInPandas(write, "range_no int, path string, n_tokens long"), "token-manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in the files, ``start`` counted over all files."""
    ship_package(manifest.sparkSession)
    before = Window.orderBy("range_no").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = manifest.withColumn("first", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def read(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["first"].tolist()):
                store, name = fs.FileSystem.from_uri(path)
                rows = []
                with store.open_input_file(name) as file:
                    for doc_id, ids in read_documents(file):
                        rows.append((doc_id, start, len(ids) // 4, zlib.crc32(ids)))
                        start += len(ids) // 4
                yield pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32"]).astype({"doc_id": "Int64"})

    return (files.repartition(max(1, manifest.count()), "range_no")
            .mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def token_file_index(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Writes all texts to token files in the shared folder and lists the documents read back from them."""
    folder = job_dir(docs.sparkSession, "token-files")
    return read_token_files(write_token_files(docs, tokenizer, folder))
