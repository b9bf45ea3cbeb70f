"""Line de-duplication that can be undone.

A line index knows which lines are held by which documents.  It has two
parts, cut into shards by the line's digest:

- exact references, one row per line and document that holds it, and their
  counts: how many documents hold a line and the smallest of their ids;
- a cuckoo filter per shard over the lines that more than one document
  holds.  Unlike a Bloom filter it can forget a line again.

A line enters its filter when a second document brings it and leaves it
when the last but one goes, so documents can be added and removed in any
order.  Reading documents, the filters tell at once that most lines are
not repeated; only the others are looked up in the counts, so a filter's
false alarms never drop a line.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regmatch.llm.hashing import mixed
from regmatch.llm.workspace import columns_but, saved
from regmatch.session import ship_package

WHITE = b" \t\n\x0b\x0c\r"
SLOTS = 4
#: Filters of up to so many bytes are sent to the tasks that read documents; beyond, all lines are looked up.
SENT_BYTES = 64 << 20
#: Text of so many bytes, at most, has its repeated lines in one shard.
SHARD_BYTES = 64 << 20


class CuckooFilter:
    """16-bit marks of 64-bit keys, each in one of two buckets of four slots.

    ``table`` is the whole state, so a filter is stored as its bytes.
    """

    def __init__(self, table: np.ndarray):
        self.table = table  # buckets x slots; 0 is free

    @classmethod
    def of(cls, keys: np.ndarray) -> CuckooFilter:
        """A filter with room for ``keys``, grown until all fit."""
        buckets = 1 << max(1, int(len(keys) / SLOTS / 0.85)).bit_length()
        while True:
            made = cls(np.zeros((buckets, SLOTS), np.uint16))
            if made.add(keys):
                return made
            buckets *= 2

    @classmethod
    def read(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy())

    def data(self) -> bytes:
        return self.table.tobytes()

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = mixed(keys.astype(np.uint64))
        mark = (keys >> np.uint64(48)).astype(np.uint16)
        mark[mark == 0] = 1
        return (keys & np.uint64(len(self.table) - 1)).astype(np.int64), mark

    def _other(self, bucket: np.ndarray, mark: np.ndarray) -> np.ndarray:
        return bucket ^ (mixed(mark.astype(np.uint64)) & np.uint64(len(self.table) - 1)).astype(np.int64)

    def add(self, keys: np.ndarray) -> bool:
        """Adds distinct keys all at once; False if the table is too full, with some of them missing."""
        bucket, mark = self._places(keys)
        for turn in range(200):
            if not len(mark):
                return True
            # The marks of a bucket take its free slots by rank; the rest try their other bucket.
            order = np.argsort(bucket, kind="stable")
            bucket, mark = bucket[order], mark[order]
            rank = np.arange(len(bucket)) - np.searchsorted(bucket, bucket)
            free = np.sort(np.where(self.table[bucket] == 0, np.arange(SLOTS), SLOTS), axis=1)
            slot = free[np.arange(len(bucket)), np.minimum(rank, SLOTS - 1)]
            put = (rank < SLOTS) & (slot < SLOTS)
            self.table[bucket[put], slot[put]] = mark[put]
            bucket, mark, rank = bucket[~put], mark[~put], rank[~put]
            if turn % 2 and len(mark):  # both buckets were full: the first of each bucket drives a mark out
                first = np.concatenate([[True], bucket[1:] != bucket[:-1]])
                out = (turn // 2 + mark[first]) % SLOTS
                driven = self.table[bucket[first], out]
                self.table[bucket[first], out] = mark[first]
                mark[first] = driven
            bucket = self._other(bucket, mark)
        return False

    def remove(self, keys: np.ndarray) -> None:
        """Takes out keys that were added before."""
        for bucket, mark in zip(*(x.tolist() for x in self._places(keys))):
            for at in (bucket, int(self._other(np.array([bucket]), np.array([mark], np.uint16))[0])):
                found = np.flatnonzero(self.table[at] == mark)
                if len(found):
                    self.table[at, found[0]] = 0
                    break

    def has(self, keys: np.ndarray) -> np.ndarray:
        """True for every key added, and for about one in 8,000 others."""
        bucket, mark = self._places(keys)
        other = self._other(bucket, mark)
        return ((self.table[bucket] == mark[:, None]) | (self.table[other] == mark[:, None])).any(1)


@dataclass
class LineIndex:
    """``references``: shard, key, check, doc_id; ``counts``: shard, key, check, n_docs, first_doc; ``filters``: shard, filter."""

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int
    least: int


def line_keys(text: str | None, least: int) -> list[tuple[int, int] | None]:
    """A 128-bit digest for each line of a text, None for keys of under ``least`` characters.

    A line's key is the line without outer ASCII white space, A-Z in lower case.
    """
    keys: list[tuple[int, int] | None] = []
    for line in (text or "").encode("utf-8", "surrogatepass").split(b"\n"):
        key = line.strip(WHITE).lower()
        if len(key) < least or len(key) < 4 * least and len(key.decode("utf-8", "surrogatepass")) < least:
            keys.append(None)
        else:
            digest = xxhash.xxh3_128_intdigest(key)
            keys.append(((digest >> 64) - (1 << 63), (digest & (1 << 64) - 1) - (1 << 63)))
    return keys


def document_lines(docs: DataFrame, shards: int, least: int, filters: Broadcast | None = None) -> DataFrame:
    """``shard, key, check, doc_id``: the different lines of each document, without those that ``filters`` rule out.

    Lines of fewer than ``least`` characters and rows without an id give none.
    """
    ship_package(docs.sparkSession)

    def lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = filters and {shard: CuckooFilter.read(data) for shard, data in filters.value.items()}
        for batch in batches:
            rows = np.array([(key[0] % shards, *key, doc_id) for doc_id, text in zip(batch["doc_id"], batch["text"])
                             for key in {k for k in line_keys(text, least) if k}], np.int64).reshape(-1, 4)
            if known is not None:
                rows = rows[np.argsort(rows[:, 0], kind="stable")]
                parts = np.split(rows, np.flatnonzero(np.diff(rows[:, 0])) + 1) if len(rows) else []
                rows = np.concatenate([rows[:0], *(part[known[part[0, 0]].has(part[:, 1])] for part in parts
                                                   if part[0, 0] in known)])
            yield pd.DataFrame(rows, columns=["shard", "key", "check", "doc_id"])

    return (docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
            .mapInPandas(lines, "shard int, key long, check long, doc_id long"))


def build_index(docs: DataFrame, shards: int | None = None, least: int = 10) -> LineIndex:
    """The index of ``docs``; lines of fewer than ``least`` characters are never repeated ones.

    Unless given, the number of shards follows the text's size, so that a
    shard's lines fit a task; it also has to do for documents added later.
    """
    if shards is None:
        shards = max(64, (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SHARD_BYTES)
    return _indexed(document_lines(docs, shards, least), None, shards, least)


def add_documents(index: LineIndex, docs: DataFrame) -> LineIndex:
    """The index with ``docs`` as well; documents already in it, by id, gain the lines they lack."""
    more = document_lines(docs, index.shards, index.least)
    return _indexed(index.references.unionByName(more).distinct(), index, index.shards, index.least)


def remove_documents(index: LineIndex, doc_ids: DataFrame) -> LineIndex:
    """The index as if the documents in ``doc_ids`` had never been added."""
    left = index.references.join(doc_ids.select("doc_id").distinct(), "doc_id", "left_anti").select(*index.references.columns)
    return _indexed(left, index, index.shards, index.least)


def _indexed(references: DataFrame, before: LineIndex | None, shards: int, least: int) -> LineIndex:
    references = saved(references, "line-references")
    counts = saved(references.groupBy("shard", "key", "check").agg(
        F.count_distinct("doc_id").alias("n_docs") if before is None else F.count("*").alias("n_docs"),
        F.min("doc_id").alias("first_doc")), "line-counts")
    repeated = counts.where("n_docs > 1").select("shard", "key", "check", F.lit(1).alias("change"))
    if before is None:
        filters = repeated.groupBy("shard").applyInPandas(
            lambda rows: pd.DataFrame({"shard": rows["shard"][:1], "filter": [CuckooFilter.of(rows["key"].to_numpy()).data()]}),
            "shard int, filter binary")
    else:
        old = before.counts.where("n_docs > 1").select("shard", "key", "check", F.lit(-1).alias("change"))
        # 1: newly repeated, 0: repeated before and now, -1: repeated no more
        moves = repeated.unionByName(old).groupBy("shard", "key", "check").agg(F.sum("change").alias("change"))
        filters = moves.groupBy("shard").cogroup(before.filters.groupBy("shard")).applyInPandas(
            _moved, "shard int, filter binary")
    return LineIndex(references, counts, saved(filters, "line-filters"), shards, least)


def _moved(moves: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
    """A shard's filter after lines became repeated or ceased to be."""
    if moves.empty:
        return stored
    keys, change = moves["key"].to_numpy(), moves["change"].to_numpy()
    found = CuckooFilter.read(stored["filter"].iloc[0]) if len(stored) else None
    if found is not None:
        found.remove(keys[change < 0])
    if found is None or not found.add(keys[change > 0]):
        found = CuckooFilter.of(keys[change >= 0])
    return pd.DataFrame({"shard": moves["shard"][:1], "filter": [found.data()]})


def drop_repeated_lines(docs: DataFrame, index: LineIndex, counted: bool = True) -> DataFrame:
    """``docs`` with ``text`` less the lines that a document of a smaller id holds, and ``n_lines, n_dropped``.

    ``n_lines`` counts lines before dropping; a null or empty text is one
    empty line and stays as it is.  Rows without an id stay whole.  Rows
    that share an id are one document.  Columns of ``docs`` named like the
    two counts are replaced; without ``counted`` there are no counts and
    all columns stay.
    """
    size = index.filters.agg(F.sum(F.length("filter"))).first()[0] or 0
    filters = (docs.sparkSession.sparkContext.broadcast({r["shard"]: bytes(r["filter"]) for r in index.filters.collect()})
               if size <= SENT_BYTES else None)
    held = document_lines(docs, index.shards, index.least, filters)
    drop = (held.join(index.counts.where("n_docs > 1"), ["shard", "key", "check"]).where("doc_id > first_doc")
            .groupBy(F.col("doc_id").alias("__doc")).agg(F.collect_set(F.struct("key", "check")).alias("__drop")))
    least, names = index.least, columns_but(docs, "n_lines", "n_dropped") if counted else docs.columns
    counts = [T.StructField(name, T.LongType()) for name in ("n_lines", "n_dropped")] if counted else []
    schema = T.StructType([*(docs.schema[name] for name in names), *counts])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_lines, n_dropped = [], [], []
            for text, drop in zip(batch.column("text").to_pylist(), batch.column("__drop").to_pylist()):
                lines = (text or "").split("\n")
                n_lines.append(len(lines))
                if drop:
                    gone = {(d["key"], d["check"]) for d in drop}
                    lines = [line for line, key in zip(lines, line_keys(text, least)) if key not in gone]
                    text = "\n".join(lines)
                texts.append(text)
                n_dropped.append(n_lines[-1] - len(lines))
            kept = [pa.array(texts, pa.string()) if name == "text" else batch.column(name) for name in names]
            numbers = [pa.array(n, pa.int64()) for n in (n_lines, n_dropped)] if counted else []
            yield pa.RecordBatch.from_arrays([*kept, *numbers], names=schema.names)

    return docs.join(drop, F.col("doc_id") == F.col("__doc"), "left").drop("__doc").mapInArrow(cut, schema)
