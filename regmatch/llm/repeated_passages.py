"""Byte strings that documents share, found by merging Burrows-Wheeler transforms.

Every string of ``LENGTH`` bytes holds an anchor: its bytes of the smallest
hash.  Equal strings have equal anchors, so it is enough to compare
strings around equal anchors, and these can be dealt to tasks by anchor:

1. anchors that occur in more than one document are noted in a bitmap of
   fixed size; what it lets pass too much costs time only;
2. documents fall into buckets, and each bucket sends the bytes around its
   repeated anchors once, with the smallest document that has them, however
   many documents do;
3. each task sorts the suffixes of a few shards of these contexts, and
   merges the shards' Burrows-Wheeler transforms by refining their
   interleaving a few symbols at a time; once ``LENGTH`` symbols are read
   the borders that were found part the suffixes into intervals of equal
   strings, and the smallest document of each is known;
4. the buckets learn which of their strings a smaller document has, and cut
   the bytes these cover.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regmatch.llm.hashing import StretchHash
from regmatch.session import ship_package

LENGTH, GRAM = 50, 24
STARTS = LENGTH - GRAM + 1  # places of an anchor in a string
BEFORE = STARTS - 1
WIDTH = BEFORE + LENGTH
BITS = 27  # of the bitmap's index
SLICE = 2 << 20
#: Text of one bucket, and contexts merged at once, in bytes.
BUCKET, SHARD = 16 << 20, 1 << 20
#: Contexts compared at once, so that a transform stays in the processor's cache; those of one anchor are never parted.
TOGETHER = 2_000
_GRAM_HASH = np.random.default_rng(5).integers(1, 1 << 32, 256, np.uint32)


def anchors(data: np.ndarray) -> np.ndarray:
    """Where an anchor starts, ascending."""
    if len(data) < LENGTH:
        return np.zeros(0, np.int64)
    h = _GRAM_HASH[data]
    for step, factor in ((1, 0x9E3779B1), (2, 0x85EBCA77), (4, 0xC2B2AE3D), (8, 0x27D4EB2F), (8, 0x165667B1)):
        h = h[:-step] * np.uint32(factor) + h[step:]
    h ^= h >> np.uint32(15)
    h *= np.uint32(0x2C1B3C6D)
    h ^= h >> np.uint32(13)

    def sliding(x: np.ndarray, best) -> np.ndarray:
        width = 1
        while width * 2 <= STARTS:
            x, width = best(x[:-width], x[width:]), width * 2
        return best(x[:len(x) - (STARTS - width)], x[STARTS - width:])

    least = sliding(h, np.minimum)
    edge = np.zeros(STARTS - 1, np.uint32)
    return np.flatnonzero(sliding(np.concatenate([edge, least, edge]), np.maximum) == h)


def slices(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Texts joined to arrays of about ``SLICE`` bytes: number of the first, bytes, borders of the texts."""
    held, first, size = [], 0, 0
    for i, text in enumerate(texts):
        held.append((text or "").encode("utf-8", "surrogatepass"))
        size += len(held[-1])
        if size >= SLICE or i == len(texts) - 1:
            yield first, np.frombuffer(b"".join(held), np.uint8), np.concatenate([[0], np.cumsum([len(x) for x in held])])
            held, first, size = [], i + 1, 0


class Contexts:
    """Anchors of joined texts with the bytes around them, cut at the borders of their text."""

    def __init__(self) -> None:
        self.hash = StretchHash()

    def find(self, data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, ...]:
        """Position, text, hash of the anchor, start and end of the context."""
        at = anchors(data)
        text = np.searchsorted(borders, at, side="right") - 1
        inside = at + GRAM <= borders[text + 1]
        at, text = at[inside], text[inside]
        self.sums = self.hash.sums(data)
        return at, text, self.hash.of(self.sums, at, at + GRAM), np.maximum(at - BEFORE, borders[text]), np.minimum(at + LENGTH, borders[text + 1])

    def keys(self, at: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Equal for equal contexts with the anchor at the same place."""
        return self.hash.of(self.sums, start, end) * np.uint64(2 * WIDTH + 1) + (at - start).astype(np.uint64)


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Starts of the runs of equal keys."""
    new = np.ones(len(keys[0]), bool)
    if len(new):
        new[1:] = np.any([k[1:] != k[:-1] for k in keys], 0)
    return np.flatnonzero(new)


def wide_symbols(strings: np.ndarray) -> tuple[np.ndarray, int]:
    """For each place of the rows, read as cycles, the next few symbols as one number of 16 bits, and how many they are.

    Numbers are in the symbols' order and equal only for equal symbols.
    They stand for five symbols where the rows hold few enough different
    stretches, as texts do, else for two.
    """
    def ranked(codes: np.ndarray) -> tuple[np.ndarray, int]:
        seen = np.zeros(int(codes.max()) + 1, bool)
        seen[codes] = True
        rank = np.cumsum(seen, dtype=np.int32) - 1
        return rank[codes], int(rank[-1]) + 1

    one, ones = ranked(strings)
    two, twos = ranked(one * ones + np.roll(one, -1, 1))
    if twos <= 1 << 12:
        four, fours = ranked(two * twos + np.roll(two, -2, 1))
        if fours * ones <= 1 << 26:
            five, fives = ranked(four * ones + np.roll(one, -4, 1))
            if fives <= 1 << 16:
                return five.astype(np.uint16), 5
    return two.astype(np.uint16), 2


def transform(codes: np.ndarray, stride: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of the rows in order of their next ``LENGTH`` symbols, and the wide symbol before each: their transform.

    Rows are cycles that end in a symbol of their own, 0; ``codes`` are
    their wide symbols of ``stride`` symbols each.
    """
    order = np.lexsort([np.roll(codes, -i, 1).ravel() for i in range(LENGTH - stride, -1, -stride)])
    return order, np.roll(codes, stride, 1).ravel()[order]


def merge(transforms: list[np.ndarray], stride: int) -> tuple[np.ndarray, np.ndarray]:
    """How the suffixes of several transforms interleave, and the starts of the intervals of equal strings."""
    symbols = np.concatenate(transforms)
    merged = np.repeat(np.arange(len(transforms), dtype=np.uint8), [len(t) for t in transforms])
    group = np.zeros(len(symbols), np.int32)
    for _ in range(LENGTH // stride):
        taken = np.empty(len(symbols), symbols.dtype)
        taken[np.argsort(merged, kind="stable")] = symbols  # each shard's symbols keep their order
        by_symbol = np.argsort(taken, kind="stable")
        merged, symbol, group = merged[by_symbol], taken[by_symbol], group[by_symbol]
        border = (symbol[1:] != symbol[:-1]) | (group[1:] != group[:-1])
        group = np.zeros(len(symbols), np.int32)
        np.cumsum(border, out=group[1:])
    return merged, _runs(group)


def smaller_documents(contexts: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each context a bit mask of the strings in it that one of a smaller document has.

    ``contexts`` are rows of ``WIDTH`` symbols (byte + 1, 0 beyond the
    text) with the anchor at ``BEFORE``.
    """
    strings = np.concatenate([contexts, np.zeros((len(contexts), 1), np.uint16)], 1)
    shards = np.array_split(np.arange(len(strings)), min(255, max(2, -(-strings.size // SHARD))))
    codes, stride = wide_symbols(strings)
    sorted_shards = [transform(codes[rows], stride) for rows in shards]
    merged, starts = merge([symbols for _, symbols in sorted_shards], stride)
    suffix = np.empty(len(merged), np.int64)
    suffix[np.argsort(merged, kind="stable")] = np.concatenate(
        [order + rows[0] * strings.shape[1] if len(rows) else order for (order, _), rows in zip(sorted_shards, shards)])
    row, place = np.divmod(suffix, strings.shape[1])
    least = np.repeat(np.minimum.reduceat(docs[row], starts), np.diff(starts, append=len(row)))
    whole = (contexts != 0).cumsum(1, dtype=np.int32)
    full = np.zeros((len(contexts), strings.shape[1]), bool)
    full[:, :STARTS] = np.concatenate([whole[:, LENGTH - 1:LENGTH], whole[:, LENGTH:] - whole[:, :-LENGTH]], 1) == LENGTH
    hit = np.zeros(full.shape, bool)
    hit[row, place] = least < docs[row]
    masks = np.zeros(len(contexts), np.uint64)
    for j in range(STARTS):
        masks |= (hit[:, j] & full[:, j]).astype(np.uint64) << np.uint64(j)
    return masks


def own_strings(found: np.ndarray) -> np.ndarray:
    """``smaller_documents`` for rows of ``CONTEXT``."""
    place, left, right = np.arange(-BEFORE, LENGTH), found["left"].astype(int), found["right"].astype(int)
    inside = (place >= -left[:, None]) & (place < right[:, None])
    return smaller_documents(np.where(inside, found["around"].astype(np.uint16) + 1, 0).astype(np.uint16), found["doc"])


def cut_repeated(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept``: each text's bytes less those that a smaller document has.

    Removed is every byte covered by a string of ``LENGTH`` bytes that also
    starts in a document of a smaller id; strings are judged on the texts
    as given.  ``kept`` are the remaining bytes, ``n_spans`` the unbroken
    runs removed.  A null text is empty.  Rows that share an id are one
    document and never cut each other; rows without an id count as the
    smallest document.
    """
    spark = docs.sparkSession
    ship_package(spark)
    # pandas would round large ids beside a null, so rows without an id carry the smallest one and a mark.
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(np.iinfo(np.int64).min)).alias("doc_id"),
                       F.col("doc_id").isNull().alias("unnamed"), F.coalesce("text", F.lit("")).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets, parts = max(1, -(-size // BUCKET)), 1 << min(BITS - 3, max(3, int(size // (8 << 20)).bit_length()))
    part_bits = parts.bit_length() - 1
    shift = np.uint64(64 - part_bits)

    def by_part(keys: np.ndarray) -> Iterator[tuple[int, slice]]:
        part = (keys >> shift).astype(np.int64)  # keys ascend
        starts = _runs(part)
        return ((int(part[a]), slice(a, b)) for a, b in zip(starts, [*starts[1:], len(part)]))

    def seen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        find = Contexts()
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for first, data, borders in slices(batch["text"].tolist()):
                _, text, h, _, _ = find.find(data, borders)
                order = np.lexsort([ids[first + text], h])
                h, doc = h[order], ids[first + text][order]
                new = _runs(h, doc)
                h = h[new]  # once for each document
                starts = _runs(h)
                twice = np.minimum(np.diff(starts, append=len(h)), 2)
                h = np.repeat(h[starts], twice)
                rest = (h << np.uint64(part_bits) >> np.uint64(32)).astype(np.uint32)  # 32 bits tell a part's anchors apart
                yield pd.DataFrame([(part, rest[at].tobytes()) for part, at in by_part(h)], columns=["part", "hashes"])

    def repeated(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        h = np.sort(np.frombuffer(b"".join(rows["hashes"]), np.uint32))
        index = h[1:][h[1:] == h[:-1]] >> np.uint32(32 + part_bits - BITS)
        bits = np.zeros((1 << BITS) // parts, np.uint8)
        bits[index] = 1
        return pd.DataFrame({"part": [key[0]], "bits": [np.packbits(bits).tobytes()]})

    noted = docs.mapInPandas(seen, "part int, hashes binary").groupBy("part").applyInPandas(repeated, "part int, bits binary")
    bitmap = np.zeros((1 << BITS) // 8, np.uint8)
    for row in noted.toLocalIterator():
        bits = np.frombuffer(row["bits"], np.uint8)
        bitmap[row["part"] * len(bits):][:len(bits)] = bits
    sent = spark.sparkContext.broadcast(bitmap)

    def occurrences(rows: pd.DataFrame) -> Iterator[tuple[int, np.ndarray, np.ndarray, tuple[np.ndarray, ...]]]:
        find = Contexts()
        for first, data, borders in slices(rows["text"].tolist()):
            at, text, h, start, end = find.find(data, borders)
            index = h >> np.uint64(64 - BITS)
            known = (sent.value[index >> np.uint64(3)] >> (np.uint64(7) - (index & np.uint64(7))).astype(np.uint8) & 1).astype(bool)
            at, text, h, start, end = (x[known] for x in (at, text, h, start, end))
            yield first, data, borders, (at, text, h, start, end, find.keys(at, start, end))

    def send(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        ids, found, press = rows["doc_id"].to_numpy(), [], zstandard.ZstdCompressor()
        for first, data, _, (at, text, h, start, end, keys) in occurrences(rows):
            order = np.lexsort([ids[first + text], keys])
            order = order[_runs(keys[order])]  # the smallest document of each context
            at, start, end = at[order], start[order], end[order]
            place = at[:, None] + np.arange(-BEFORE, LENGTH)
            inside = (place >= start[:, None]) & (place < end[:, None])
            around = np.where(inside, data[np.clip(place, 0, len(data) - 1)], 0)
            found.append((h[order], keys[order], ids[first + text[order]], at - start, end - at, around))
        if not found:
            return pd.DataFrame(columns=["part", "bucket", "contexts"])
        h, keys, doc, left, right, around = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort([doc, keys, h])
        order = order[_runs(h[order], keys[order])]
        packed = np.zeros(len(order), CONTEXT)
        for name, value in zip(CONTEXT.names, (h, keys, doc, left, right, around)):
            packed[name] = value[order]
        return pd.DataFrame([(part, key[0], press.compress(packed[at].tobytes())) for part, at in by_part(packed["anchor"])],
                            columns=["part", "bucket", "contexts"])

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        blobs = [np.frombuffer(zstandard.decompress(x), CONTEXT) for x in rows["contexts"]]
        bucket = np.repeat(rows["bucket"].to_numpy(), [len(x) for x in blobs])
        found = np.concatenate(blobs)
        order = np.lexsort([found["doc"], found["key"], found["anchor"]])
        found, bucket = found[order], bucket[order]
        # One row per different context, of its smallest document; that settles anchors with a single context.
        first = _runs(found["anchor"], found["key"])
        one = np.repeat(np.arange(len(first)), np.diff(first, append=len(found)))
        every = np.uint64((1 << STARTS) - 1)
        masks = np.where(found["doc"][first][one] < found["doc"], every, np.uint64(0))
        alone = _runs(found["anchor"][first])
        several = np.repeat(np.diff(alone, append=len(first)) > 1, np.diff(alone, append=len(first)))
        if several.any():
            rows_of = first[several]
            edges = np.append(_runs(found["anchor"][rows_of]), len(rows_of))
            edges = edges[np.unique(np.searchsorted(edges[:-1], np.arange(0, len(rows_of) + TOGETHER, TOGETHER)))]
            own = np.zeros(len(first), np.uint64)
            own[several] = np.concatenate([own_strings(found[rows_of[a:b]]) for a, b in zip(edges, edges[1:])])
            masks |= own[one]
        hit = np.flatnonzero(masks)
        hit = hit[np.argsort(bucket[hit], kind="stable")]
        starts = _runs(bucket[hit])
        return pd.DataFrame([(int(bucket[hit[a]]), found["key"][hit[a:b]].tobytes(), masks[hit[a:b]].tobytes())
                             for a, b in zip(starts, [*starts[1:], len(hit)])], columns=["bucket", "keys", "masks"])

    def cut(rows: pd.DataFrame, told: pd.DataFrame) -> pd.DataFrame:
        ids, out = rows["doc_id"].to_numpy(), []
        known, masks = (np.frombuffer(b"".join(told[c]), np.uint64) for c in ("keys", "masks"))
        order = np.argsort(known)
        known, masks = np.append(known[order], np.uint64(0)), np.append(masks[order], np.uint64(0))
        held = list(occurrences(rows))
        all_keys, all_docs = (np.concatenate([x for x in xs]) for xs in zip(*[(k[5], ids[f + k[1]]) for f, _, _, k in held]))
        order = np.lexsort([all_docs, all_keys])
        order = order[_runs(all_keys[order])]
        own_keys, own_docs = all_keys[order], all_docs[order]
        for first, data, borders, (at, text, _, start, end, keys) in held:
            place = np.searchsorted(known[:-1], keys)
            mask = np.where(known[place] == keys, masks[place], np.uint64(0))
            smaller = own_docs[np.searchsorted(own_keys, keys)] < ids[first + text] if len(keys) else np.zeros(0, bool)
            mask = np.where(smaller, np.uint64((1 << STARTS) - 1), mask)
            edges = np.zeros(len(data) + 1, np.int32)
            for j in range(STARTS):
                begin = at - BEFORE + j
                begin = begin[(mask >> np.uint64(j) & np.uint64(1)).astype(bool) & (begin >= start) & (begin + LENGTH <= end)]
                np.add.at(edges, begin, 1)
                np.add.at(edges, begin + LENGTH, -1)
            gone = np.cumsum(edges[:-1]) > 0
            for i, (a, b) in enumerate(zip(borders[:-1], borders[1:])):
                lost = gone[a:b]
                out.append((b - a, int(lost.sum()), int((lost & ~np.concatenate([[False], lost[:-1]])).sum()), data[a:b][~lost].tobytes()))
        return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept"]).assign(
            doc_id=ids, unnamed=rows["unnamed"].to_numpy())

    bucketed = docs.withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).cast("int"))
    contexts = bucketed.groupBy("bucket").applyInPandas(send, "part int, bucket int, contexts binary")
    told = contexts.groupBy("part").applyInPandas(compare, "bucket int, keys binary, masks binary")
    found = bucketed.groupBy("bucket").cogroup(told.groupBy("bucket")).applyInPandas(
        cut, "n_bytes long, n_removed long, n_spans long, kept binary, doc_id long, unnamed boolean")
    return found.select(F.when(~F.col("unnamed"), F.col("doc_id")).alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept")


CONTEXT = np.dtype([("anchor", np.uint64), ("key", np.uint64), ("doc", np.int64), ("left", np.uint8), ("right", np.uint8),
                    ("around", np.uint8, WIDTH)])
