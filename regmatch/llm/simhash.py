"""Near-duplicate documents by SimHash fingerprints and an index in Gray order.

A bit of a document's fingerprint is 1 if more than half of its word
shingles' hashes have it.  Fingerprints that differ in few bits are linked:

1. fingerprints are cut into more stretches of bits than may differ, so two
   linked ones agree on some choice of stretches; for every choice, those
   that agree on its bits meet in one task;
2. a task sorts its fingerprints by Gray rank, where neighbours differ in few
   bits, and builds a tree over them: a node holds the bits that all below it
   share and no node above has named;
3. each fingerprint descends the tree and adds up its differences to the
   nodes; a whole group of fingerprints is left out once they are too many, or
   if the group is joined to it already;
4. what the tasks joined are the links of the groups of near duplicates.

Tasks that would hold too many fingerprints are cut into parts, and every two
parts meet in a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from regmatch.llm.hashing import LOWER
from regmatch.llm.workspace import saved
from regmatch.operators.components import connected_components
from regmatch.session import ship_package
from regmatch.sources.workspace import job_dir

BITS = 64
SEED = 42
#: Fingerprints that meet in one task, about.
TOGETHER = 1 << 14
#: Children of a tree node.
FANOUT = 4
_LOWER = LOWER.tobytes()


def fingerprint(text: bytes | None, words: int = 4) -> int:
    """The fingerprint of a UTF-8 text as a signed 64-bit number; 0 without any word."""
    found = (text or b"").translate(_LOWER).split()
    if not found:
        return 0
    n = min(words, len(found))
    joined = memoryview(b" ".join(found))
    end = np.cumsum([len(word) + 1 for word in found]) - 1
    start = np.concatenate([[0], end[:-1] + 1]).tolist()
    end, votes, total = end.tolist(), np.zeros(BITS, np.int64), len(found) - n + 1
    for at in range(0, total, 1 << 16):
        hashes = b"".join([xxh64_digest(joined[a:b], SEED) for a, b in zip(start[at:min(at + (1 << 16), total)], end[at + n - 1:])])
        votes += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, BITS // 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > total).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """``doc_id, fingerprint``: one row per document, ids of any value or none."""
    ship_package(docs.sparkSession)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text, words) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(sign, "doc_id long, fingerprint long")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in the Gray sequence, where every code differs from the next in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayTree:
    """Codes in Gray order under nodes that hold their shared bits; ``agreed`` bits come first in the order."""

    def __init__(self, codes: np.ndarray, agreed: int = 0):
        self.agreed = np.uint64(agreed)
        self.codes = codes[np.lexsort([gray_rank(codes), gray_rank(codes & self.agreed)])]
        low, high, levels = self.codes, self.codes, []
        while True:
            levels.append((low, ~(low ^ high)))  # a node's pattern, and the bits it holds for
            if len(low) <= FANOUT:
                break
            first = np.arange(0, len(low), FANOUT)
            low, high = np.bitwise_and.reduceat(low, first), np.bitwise_or.reduceat(high, first)
        # A bit counts once on the way down: at the highest node that has it.
        self.levels = [(low, shared if i + 1 == len(levels) else shared & ~np.repeat(levels[i + 1][1], FANOUT)[:len(low)])
                       for i, (low, shared) in enumerate(levels)][::-1]

    def joined(self, differing: int) -> np.ndarray:
        """For each of ``codes`` the first code that links of up to ``differing`` bits lead to."""
        n = len(self.codes)
        root = np.arange(n)
        order, at, step = np.random.default_rng(0).permutation(n), 0, 16
        while at < n:  # a few first: they join large groups, which the others then leave out
            root = _join(root, *self._near(order[at:at + step], root, differing))
            at, step = at + step, min(2 * step, 512)
        return root

    def _near(self, of: np.ndarray, root: np.ndarray, differing: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of codes within ``differing`` bits, one of them in ``of``, that aren't joined yet."""
        whole = [(root, root)]  # the first and last root below each node
        for _ in self.levels[1:]:
            first = np.arange(0, len(whole[-1][0]), FANOUT)
            whole.append((np.minimum.reduceat(whole[-1][0], first), np.maximum.reduceat(whole[-1][1], first)))
        query = node = np.zeros(0, np.int64)
        for depth, ((pattern, bits), (least, most)) in enumerate(zip(self.levels, whole[::-1])):
            if depth:
                query, node = np.repeat(query, FANOUT), (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                spent = np.repeat(spent, FANOUT)
                inside = node < len(pattern)
                query, node, spent = query[inside], node[inside], spent[inside]
            else:
                query, node = np.repeat(of, len(pattern)), np.tile(np.arange(len(pattern)), len(of))
                spent = np.zeros(len(query), np.int64)
            differ = (self.codes[query] ^ pattern[node]) & bits[node]
            spent = spent + np.bitwise_count(differ)
            done = (least[node] == most[node]) & (least[node] == root[query])
            stay = (spent <= differing) & (differ & self.agreed == 0) & ~done
            query, node, spent = query[stay], node[stay], spent[stay]
        return query, node


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root`` after each of ``a`` is joined with its partner in ``b``."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return root
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root = root[root]


def agreements(count: int, differing: int) -> list[int]:
    """Sets of bits, as masks: codes that differ in up to ``differing`` bits agree on one of them.

    With more codes the sets get larger, so that few codes agree on one.
    """
    stretches = differing + 1
    while count >> (BITS * (stretches - differing) // stretches) > TOGETHER and stretches < BITS:
        stretches += 1
    edges = [BITS * i // stretches for i in range(stretches + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(masks, stretches - differing)]


def linked_codes(codes: DataFrame, differing: int = 4) -> DataFrame:
    """``node, link`` for every code of ``codes`` (distinct, column ``node``) with another near it.

    Codes of the same ``link`` reach each other over links of up to
    ``differing`` bits; ``link`` is one of them.
    """
    count = codes.count()
    masks = agreements(count, differing)
    tasks = ceil(count / TOGETHER) or 1
    signed = [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]
    choices = F.explode(F.array(*[F.struct(F.lit(i).alias("choice"), F.col("node").bitwiseAND(F.lit(mask)).alias("bits"))
                                  for i, mask in enumerate(signed)]))
    rows = codes.select("node", choices.alias("in")).select(
        "node", "in.choice", F.pmod(F.xxhash64("in.bits"), F.lit(tasks)).alias("task"))
    # Two halves at least, if there are too many for one task: every two parts then meet.
    sizes = rows.groupBy("choice", "task").agg(F.count("*").alias("n")).select(
        "choice", "task", F.when(F.col("n") > 2 * TOGETHER, F.ceil(F.col("n") / F.lit(TOGETHER // 2))).otherwise(1).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    others = F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda part: part != F.col("own")))
    met = rows.join(sizes, ["choice", "task"]).withColumn("own", own).withColumn("other", F.explode(others))

    def link(key: tuple, found: pd.DataFrame) -> pd.DataFrame:
        tree = GrayTree(found["node"].to_numpy(np.int64).view(np.uint64), masks[key[0]])
        root = tree.joined(differing)
        several = np.bincount(root, minlength=len(root))[root] > 1
        return pd.DataFrame({"node": tree.codes[several].view(np.int64), "link": tree.codes[root[several]].view(np.int64)})

    return met.groupBy("choice", "task", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")).applyInPandas(
        link, "node long, link long")


def fingerprint_groups(docs: DataFrame, differing: int = 4, words: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id``: the smallest id of the documents reachable over links.

    Documents are linked if their fingerprints differ in ``differing`` bits
    at most.  Null and empty texts, and texts of white space, have fingerprint
    0 and are linked like any other; a text of fewer than ``words`` words is
    one shingle.  Rows that share an id are documents of their own; a row
    without an id takes its group's smallest, which is null if none has one.
    """
    spark = docs.sparkSession
    signed = saved(fingerprints(docs, words), "fingerprints")
    codes = saved(signed.groupBy(F.col("fingerprint").alias("node")).agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    links = saved(linked_codes(codes.select("node"), differing).distinct(), "fingerprint-links")
    found = connected_components(spark, codes.select("node"), links, job_dir(spark, "fingerprint-groups"))
    labelled = codes.join(found, "node")
    smallest = labelled.groupBy("label").agg(F.min("first").alias("component_id"))
    of = labelled.join(smallest, "label").select(F.col("node").alias("fingerprint"), "component_id")
    return signed.join(of, "fingerprint").select("doc_id", "fingerprint", "component_id")
