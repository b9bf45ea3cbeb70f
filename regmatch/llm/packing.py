"""Packing documents into sequences of a fixed token capacity by bulk-synchronous best fit.

Documents longer than the capacity are cut into full pieces; every other
piece is placed whole.  Placing runs in rounds: pieces and gaps (the free
room of open sequences) stand in order of size, a sweep gives each gap the
longest waiting piece that it holds, pieces that want the same gap are
ranked and the rest go on to the next one, the gaps shrink, and the next
round starts.  New sequences open only when no gap holds any piece.

Sizes are whole numbers up to the capacity, so pieces of one length stand
in the order as one run, however many they are.  The sweeps decide for
runs, over the whole corpus at once and at a cost that does not grow with
it; tasks number the pieces and look up their places.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regmatch.llm.tokens import word_encoder
from regmatch.llm.workspace import columns_but, saved
from regmatch.session import ship_package


def best_fit_runs(counts: dict[int, int], capacity: int, share: float = 0.95) -> list[tuple[int, int, int]]:
    """Places for ``counts`` pieces of each length 1..capacity: runs ``(position, sequence, offset)``.

    Positions number the pieces from 0 in order of length.  The piece at a
    run's position lies at ``offset`` in ``sequence``, the next one at the
    same offset in the next sequence, and so on up to the next run.
    """
    left, position, total = {n: counts[n] for n in sorted(counts)}, {}, 0
    for length, number in left.items():
        position[length] = total
        total += number
    runs, gaps, opened = [], [], 0  # gaps: room, first sequence, number of sequences

    def place(length: int, room: int, sequence: int, number: int) -> int:
        number = min(number, left[length])
        runs.append((position[length], sequence, capacity - room))
        position[length] += number
        left[length] -= number
        if not left[length]:
            del left[length]
        shrunk.append((room - length, sequence, number))
        return number

    while left:
        # This round's pieces are close to the longest left, as short ones fill what long ones leave.
        longest = max(left)
        to_come = sorted((length for length in left if length >= longest * share), reverse=True)
        waiting, shrunk, before = [], [], len(runs)
        for room, sequence, number in sorted(gaps):
            while to_come and to_come[-1] <= room:
                waiting.append(to_come.pop())
            while number and waiting:
                taken = place(waiting[-1], room, sequence, number)
                sequence, number = sequence + taken, number - taken
                if waiting[-1] not in left:
                    waiting.pop()
            if number:
                shrunk.append((room, sequence, number))
        if len(runs) == before:  # no gap holds any of them: as many new sequences as their tokens need
            new = -(-sum(length * left[length] for length in to_come) // capacity)
            for length in to_come:
                if new:
                    taken = place(length, capacity, opened, new)
                    opened, new = opened + taken, new - taken
        least = min(left, default=capacity + 1)
        gaps = [gap for gap in shrunk if gap[0] >= least]
    return sorted(runs)


def pack(pieces: DataFrame, capacity: int = 2048, shard_pieces: int = 200_000) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each piece of ``length`` 1..capacity lies.

    Sequences are numbered from 0 and filled from offset 0 without gaps.
    Tasks take about ``shard_pieces`` pieces each; the number changes no
    sequence's fill.  Needs a column ``length``; others are kept, but for
    those named like the two new ones, which are replaced.  An empty table
    gives an empty one.  The table is read three times: write it first if
    it is dear to compute.
    """
    shards = max(1, -(-pieces.count() // shard_pieces))
    names = columns_but(pieces, "sequence_id", "offset")
    schema = T.StructType([*(pieces.schema[name] for name in names), T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])
    dealt = pieces.select(*names, F.xxhash64(*names).alias("__order")).withColumn("__shard", F.pmod("__order", F.lit(shards)))
    counts = saved(dealt.groupBy("__shard", F.col("length").cast("long").alias("__length")).agg(F.count("*").alias("__n")),
                   "piece-lengths")
    lengths = {r["__length"]: r["n"] for r in counts.groupBy("__length").agg(F.sum("__n").alias("n")).collect()}
    sizes = np.array(sorted(lengths), np.int64)
    first = np.cumsum([0, *(lengths[size] for size in sizes.tolist())])  # position of each length's first piece
    runs = np.array(best_fit_runs(lengths, capacity), np.int64).reshape(-1, 3)
    # how many pieces of the same length the shards before hold
    earlier = F.sum("__n").over(Window.partitionBy("__length").orderBy("__shard")) - F.col("__n")

    def place(rows: pa.Table, starts: pa.Table) -> pa.Table:
        rows = rows.sort_by([("length", "ascending"), ("__order", "ascending")])  # so that reruns agree
        length = rows["length"].to_numpy().astype(np.int64)
        starts = starts.sort_by("__length")
        shift = starts["__earlier"].to_numpy()[np.searchsorted(starts["__length"].to_numpy(), length)]
        position = first[np.searchsorted(sizes, length)] + shift + np.arange(len(length)) - np.searchsorted(length, length)
        run = runs[np.searchsorted(runs[:, 0], position, side="right") - 1]
        placed = rows.select(names).append_column("sequence_id", pa.array(run[:, 1] + position - run[:, 0]))
        return placed.append_column("offset", pa.array(run[:, 2]))

    starts = counts.select("__shard", "__length", earlier.alias("__earlier"))
    return dealt.groupBy("__shard").cogroup(starts.groupBy("__shard")).applyInArrow(place, schema)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0,
                 keep_ids: bool = False) -> DataFrame:
    """Each text's token ids, closed by ``end_id`` and cut into pieces of ``capacity``; the last may be shorter.

    Returns ``doc_id, piece, start, length, ids_crc32`` and with
    ``keep_ids`` the ids (little-endian unsigned 32-bit).  A null or empty
    text is one piece with the end id alone; columns other than
    ``doc_id`` and ``text`` are left out.
    """
    ship_package(docs.sparkSession)
    end, width = end_id.to_bytes(4, "little"), 4 * capacity

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], encoder.encode(batch["text"].tolist())):
                ids += end
                for piece, at in enumerate(range(0, len(ids), width)):
                    part = ids[at:at + width]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part), part)[:5 + keep_ids])
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "ids"][:5 + keep_ids])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = "doc_id string, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids
    # Ids travel as text, since pandas would round large ones beside a null.
    return (docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInPandas(cut, schema)
            .withColumn("doc_id", F.col("doc_id").cast(kind)))


def assemble(placed: DataFrame, pieces: DataFrame) -> DataFrame:
    """``(sequence_id, ids)``: the token ids of every packed sequence, from ``pieces`` that kept their ids."""
    parts = placed.join(pieces.select("doc_id", "piece", "ids"), ["doc_id", "piece"])
    in_order = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    whole = F.aggregate(in_order, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return parts.groupBy("sequence_id").agg(whole.alias("ids"))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """Every token of ``docs`` in sequences of at most ``capacity``: one row per piece with its place."""
    return pack(saved(token_pieces(docs, tokenizer, capacity), "token-pieces"), capacity)
