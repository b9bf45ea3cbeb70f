"""Exact top-k search by BM25 with block-max pruning.

Documents fall into shards of bounded size and cross the network once; the
queries' words are written to the shared folder, from where every shard's task
reads them file by file.  It builds an inverted index of the words that a
file's queries hold, cut into blocks of documents, and keeps the highest score a word gives within each block.
For a query the sum of these bounds every document of a block, so a block
is scored only for the queries whose k-th score so far it may beat, blocks
of high bounds first.  A block meets all these queries at once, common
words as a matrix product.  Word frequencies, document count and mean length are those of all
documents, so the shards' scores compare and their best k merge exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs, parquet
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regmatch.llm.hashing import LOWER, SPACE, StretchHash
from regmatch.llm.workspace import saved
from regmatch.session import ship_package
from regmatch.sources.workspace import job_dir

K1, B = 1.2, 0.75
#: Documents of a block and of a shard, and queries answered at a time.
BLOCK, SHARD, QUERIES = 128, 8_000, 2_000
#: Words in more than this share of a shard's documents are scored as a matrix.
COMMON = 0.03
#: Scores are rounded to so many digits; bounds may be lower than a score by rounding, never by more than the slack.
DIGITS, SLACK = 9, 1e-6


class WordCounts:
    """The different words of a text as signed 64-bit hashes, A-Z in lower case, and how often each occurs."""

    def __init__(self) -> None:
        self.hash = StretchHash()

    def __call__(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        data = LOWER[np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)]
        inside = np.concatenate([[False], ~SPACE[data], [False]])
        start, end = np.flatnonzero(~inside[:-1] & inside[1:]), np.flatnonzero(inside[:-1] & ~inside[1:])
        return np.unique(self.hash.of(self.hash.sums(data), start, end).view(np.int64), return_counts=True)


def _ranges(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The numbers from each ``low`` up to its ``high``, in a row."""
    n = high - low
    return np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())


class QueryWeights:
    """The word weights of many queries: a matrix for ``common`` words, lists by word for the others."""

    def __init__(self, words: np.ndarray, queries: list[np.ndarray], weights: list[np.ndarray], common: np.ndarray):
        self.queries, self.column = len(queries), np.where(common, np.cumsum(common) - 1, -1)
        term, weight = np.searchsorted(words, np.concatenate(queries)), np.concatenate(weights)
        query, often = np.repeat(np.arange(len(queries)), [len(q) for q in queries]), common[term]
        self.matrix = np.zeros((int(common.sum()), len(queries)))
        self.matrix[self.column[term[often]], query[often]] = weight[often]
        term, query, weight = term[~often], query[~often], weight[~often]
        order = np.argsort(term, kind="stable")
        self.query, self.weight = query[order], weight[order]
        self.first = np.searchsorted(term[order], np.arange(len(words) + 1))

    def scores(self, row: np.ndarray, term: np.ndarray, impact: np.ndarray, rows: int, asked: np.ndarray) -> np.ndarray:
        """Scores of ``rows`` rows, given by their postings, for the queries that ``asked`` numbers."""
        column = self.column[term]
        often = column >= 0
        dense = np.zeros((rows, len(self.matrix)))
        dense[row[often], column[often]] = impact[often]
        every = 2 * len(asked) > self.queries  # a copy of most of the matrix costs more than it saves
        found = dense @ (self.matrix if every else self.matrix[:, asked])
        row, term, impact = row[~often], term[~often], impact[~often]
        held, n = _ranges(self.first[term], self.first[term + 1]), self.first[term + 1] - self.first[term]
        rare = np.bincount(np.repeat(row, n) * self.queries + self.query[held], np.repeat(impact, n) * self.weight[held],
                           minlength=rows * self.queries).reshape(rows, self.queries)
        return (found + rare)[:, asked] if every else found + rare[:, asked]


def best_matches(texts: list[tuple[np.ndarray, np.ndarray]], queries: list[np.ndarray], weights: list[np.ndarray], mean_length: float,
                 k: int, never: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(query, row, score)`` of the ``k`` best texts for each query, a list of words with their weights.

    Texts come as ``WordCounts``.  Only those that share a word with the query
    count; of equal scores the earlier rows win.  ``never`` pairs queries with
    rows that don't answer them.
    """
    words = np.unique(np.concatenate(queries))
    blocks, held = [], np.zeros(len(words), np.int64)
    for start in range(0, len(texts), BLOCK):
        rows, terms, impacts = [], [], []
        for i, (found, n) in enumerate(texts[start:start + BLOCK]):
            at = np.minimum(np.searchsorted(words, found), len(words) - 1)
            known = words[at] == found
            norm = K1 * (1 - B + B * n.sum() / mean_length)
            rows.append(np.full(known.sum(), i))
            terms.append(at[known])
            impacts.append((n * (K1 + 1) / (n + norm))[known])
        blocks.append(tuple(np.concatenate(x) for x in (rows, terms, impacts)))
        held += np.bincount(blocks[-1][1], minlength=len(words))
    index = QueryWeights(words, queries, weights, held > COMMON * len(texts))
    everyone = np.arange(len(queries))

    def bounds(block: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
        _, term, impact = block
        order = np.lexsort([-impact, term])
        first = order[np.flatnonzero(np.diff(term[order], prepend=-1))]  # each word's highest impact
        return index.scores(np.zeros(len(first), np.int64), term[first], impact[first], 1, everyone)[0]

    bound = np.array([bounds(block) for block in blocks]).reshape(len(blocks), len(queries))
    least = np.zeros(len(queries))  # the k-th score so far
    query, row, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    for b in np.argsort(-bound.sum(1), kind="stable"):
        asked = np.flatnonzero((bound[b] > 0) & (bound[b] >= least - SLACK))
        if not len(asked):
            continue
        # Rounded, as equal texts may differ in the last digits.
        found = index.scores(*blocks[b], min(BLOCK, len(texts) - b * BLOCK), asked).round(DIGITS)
        here = (never[1] // BLOCK == b) & np.isin(never[0], asked)
        found[never[1][here] - b * BLOCK, np.searchsorted(asked, never[0][here])] = 0
        at, who = np.nonzero((found > 0) & (found >= least[asked]))
        if not len(at):
            continue
        query, row, score = (np.concatenate(x) for x in ((query, asked[who]), (row, b * BLOCK + at), (score, found[at, who])))
        order = np.lexsort([row, -score, query])
        query, row, score = query[order], row[order], score[order]
        first = np.searchsorted(query, np.arange(len(queries) + 1))
        kept = np.arange(len(query)) - first[query] < k
        full = np.flatnonzero(np.diff(first) >= k)
        least[full] = score[first[full] + k - 1]
        query, row, score = query[kept], row[kept], score[kept]
    return query, row, score


def _lists(asked) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Words and weights of each query of a file."""
    return tuple([np.array(values) for values in asked[c].to_pylist()] for c in ("word", "weight"))


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, doc_id, score``: the ``k`` documents that match each query's text best.

    ``queries`` has ``query_id`` and ``text``.  A document is no answer to
    the query of its own id, nor is one without a common word.  Ties go to
    the smaller id.  Null texts are empty; rows without an id are no
    answers, and queries without one are not asked.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    queries = queries.where("query_id is not null").select(F.col("query_id").cast("long"), "text")
    total, words = docs.agg(F.count("*"), F.sum(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")))).first()
    mean_length, shards = max(1.0, (words or 0) / max(1, total)), max(1, -(-total // SHARD))

    def frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = WordCounts()
        for batch in batches:
            word, n = np.unique(np.concatenate([count(text)[0] for text in batch["text"]] or [np.zeros(0, np.int64)]), return_counts=True)
            yield pd.DataFrame({"word": word, "n": n})

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = WordCounts()
        for batch in batches:
            yield pd.DataFrame({"query_id": batch["query_id"], "word": [count(text)[0] for text in batch["text"]]})

    held = docs.mapInPandas(frequencies, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    asked = queries.mapInPandas(split, "query_id long, word array<long>").select("query_id", F.explode("word").alias("word"))
    weight = F.log(1 + (total - F.col("n") + 0.5) / (F.col("n") + 0.5))
    asked = asked.join(held, "word").groupBy("query_id").agg(F.sort_array(F.collect_list(F.struct("word", weight.alias("weight")))).alias("words"))
    folder = job_dir(spark, "search-queries")
    asked.select("query_id", "words.word", "words.weight").write.option("maxRecordsPerFile", QUERIES).parquet(folder)
    files = spark.read.schema("query_id long").parquet(folder).inputFiles()

    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        rows, count = rows.sort_values("doc_id", ignore_index=True), WordCounts()
        ids, texts = rows["doc_id"].to_numpy(np.int64), [count(text) for text in rows["text"]]
        found = [pd.DataFrame({"query_id": [], "doc_id": [], "score": []})]
        for file in files:
            store, path = fs.FileSystem.from_uri(file)
            asked = parquet.read_table(path, filesystem=store)
            if not len(asked):
                continue
            asking = asked["query_id"].to_numpy()
            first, last = np.searchsorted(ids, asking), np.searchsorted(ids, asking, "right")
            own = np.repeat(np.arange(len(asking)), last - first), _ranges(first, last)
            query, row, score = best_matches(texts, *_lists(asked), mean_length, k, own)
            found.append(pd.DataFrame({"query_id": asking[query], "doc_id": ids[row], "score": score}))
        return pd.concat(found).astype({"query_id": "int64", "doc_id": "int64"})

    sharded = docs.withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int"))
    found = sharded.groupBy("shard").applyInPandas(answer, "query_id long, doc_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")
