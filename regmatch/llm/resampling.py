"""Drawing documents that resemble a target text collection, by importance.

A document's features are its runs of one to three words, hashed into a fixed
number of buckets.  A bucket that the target fills more than the documents do
gains, any other loses; the sum of a document's gains, plus noise fixed by its
id, ranks it.  Taking the highest ranks samples documents without replacement,
each with odds of its likelihood under the target against the whole.

Words and their offsets come from a tokenizer's splitter by pattern, which needs
no training.  Each text is split once; its buckets are written to the shared
folder, from where they are counted and then weighed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from regmatch.llm.hashing import LOWER
from regmatch.llm.workspace import saved
from regmatch.session import ship_package

#: Words of lower-cased text: digits, letters and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BUCKETS = 10_000
LONGEST = 3
#: Longer texts are split piece by piece, at about so many bytes.
PIECE = 1 << 20
_LOWER = LOWER.tobytes()
_BETWEEN = re.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")


class Featurizer:
    """The buckets of a text's features."""

    def __init__(self) -> None:
        self.splitter = Split(Regex(WORD), "removed", invert=True)

    def __call__(self, text: bytes | None) -> tuple[int, np.ndarray]:
        """Number of words of a UTF-8 text, and the bucket of every run of up to three of them."""
        n_words, before, found = 0, b"", []
        for piece in _pieces((text or b"").translate(_LOWER)):
            # One character per byte, so that offsets count bytes; no byte of a longer character separates words.
            words = self.splitter.pre_tokenize_str(piece.decode("latin-1"))
            if not words:
                continue
            carried = before.count(b" ") + 1 if before else 0
            joined = " ".join([word for word, _ in words]).encode("latin-1")
            spans = np.fromiter(chain.from_iterable([span for _, span in words]), np.int64, 2 * len(words)).reshape(-1, 2)
            size = np.concatenate([[len(word) for word in before.split(b" ")] if before else np.zeros(0, np.int64), spans[:, 1] - spans[:, 0]])
            joined = before + b" " + joined if before else joined
            end = (np.cumsum(size + 1) - 1).astype(np.int64)
            start, end, view = (end - size).astype(np.int64).tolist(), end.tolist(), memoryview(joined)
            for more in range(LONGEST):  # runs that end among the carried words were counted before
                new = max(0, carried - more)
                found.append(np.array([crc32(view[a:b]) for a, b in zip(start[new:], end[new + more:])], np.uint32))
            n_words += len(words)
            before = joined[start[max(0, len(start) - LONGEST + 1)]:]
        return n_words, (np.concatenate(found) % BUCKETS if found else np.zeros(0)).astype("<u2")


def _pieces(data: bytes) -> Iterator[bytes]:
    """Consecutive pieces of a text; no word is cut."""
    at = 0
    while at < len(data):
        cut = _BETWEEN.search(data, at + PIECE)
        end = cut.start() if cut else len(data)
        yield data[at:end]
        at = end


def featurized(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, buckets``: a row per document; ``buckets`` holds two little-endian bytes a feature."""
    ship_package(docs.sparkSession)

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = Featurizer()
        for batch in batches:
            for at in range(0, len(batch), 256):
                some = batch.slice(at, 256)
                found = [of(text) for text in some.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), pa.array([n for n, _ in found], pa.int64()), pa.array([b.tobytes() for _, b in found], pa.binary())],
                    ["doc_id", "n_words", "buckets"])

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(featurize, "doc_id long, n_words long, buckets binary")


def histogram(features: DataFrame) -> np.ndarray:
    """How many features each of the buckets holds."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for buckets in batch.column(0):
                total += np.bincount(np.frombuffer(buckets.as_buffer(), "<u2"), minlength=BUCKETS)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["bucket", "n"])

    found = features.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(BUCKETS, np.int64)
    total[found["bucket"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return total


def gains(of_all: np.ndarray, of_target: np.ndarray) -> np.ndarray:
    """Thousandths by which the logarithm of a bucket's share is larger in the target; rounded down."""
    s, t = of_all.astype(float), of_target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS)))).astype(np.int64)


def weighed(features: DataFrame, gain: np.ndarray) -> DataFrame:
    """``doc_id, n_words, n_features, weight``: the sum of each document's gains."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = [np.frombuffer(b.as_buffer(), "<u2") for b in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([len(b) for b in buckets], pa.int64()), pa.array([int(gain[b].sum()) for b in buckets], pa.int64())],
                ["doc_id", "n_words", "n_features", "weight"])

    return features.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` for every document; ``rank`` is null for those not drawn.

    ``percent`` hundredths of the documents with at least ``least_words``
    words are drawn, those of the highest score, ties to the smaller id.
    Null and empty texts have no features, weigh 0 and are never drawn.
    Rows that share an id are documents of their own with the same noise; a
    row without an id has the noise of an empty one and loses ties.
    """
    features = saved(featurized(docs.select(F.col("doc_id").cast("long"), "text")), "features")
    gain = gains(histogram(features), histogram(featurized(target.select(F.lit(0).cast("long").alias("doc_id"), "text"))))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("long") + 0.5) / F.lit(float(1 << 32))
    noise = F.floor(-1000 * F.log(-F.log(drawn)))
    rows = weighed(features, gain).withColumn("score", F.col("weight") + noise)
    return _ranked(rows, percent, least_words).select("doc_id", "n_features", "weight", "score", "rank")


def _ranked(rows: DataFrame, percent: int, least_words: int) -> DataFrame:
    """``rows`` with their ``rank``; sorted over all tasks, each of which numbers its own rows."""
    order = [(F.col("n_words") >= least_words).desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    dealt = saved(rows.orderBy(*order).withColumn("part", F.spark_partition_id()), "documents-by-score")
    parts = dealt.groupBy("part").agg(F.count("*").alias("n"), F.count_if(F.col("n_words") >= least_words).alias("fit")).toPandas().sort_values("part")
    drawn = int(parts["fit"].sum()) * percent // 100
    before = dict(zip(parts["part"].tolist(), (parts["n"].cumsum() - parts["n"]).tolist()))  # one entry for each task
    reached = {part: n for part, n in before.items() if n < drawn}
    if not reached:
        return dealt.withColumn("rank", F.lit(None).cast("long"))
    offset = F.create_map(*chain.from_iterable((F.lit(part), F.lit(n)) for part, n in reached.items()))
    top = dealt.where(F.col("part").isin(list(reached)))
    place = F.row_number().over(Window.partitionBy("part").orderBy(*order)) + offset[F.col("part")]
    ranked = top.withColumn("rank", place.cast("long")).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.unionByName(dealt.where(~F.col("part").isin(list(reached))).withColumn("rank", F.lit(None).cast("long")))
