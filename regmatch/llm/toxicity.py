"""Toxic spans by a linear-chain conditional random field.

Words of a line are tagged toxic or not.  A word's own weight is the sum of
the weights of its features (the word, its first letters); two transition
weights say how likely a toxic word follows a clean and a toxic one.  The
forward-backward algorithm gives each word's marginal probability.  A
document's score comes from the expected number of toxic words in it, by a
logistic curve fitted to the labels of documents; words of a marginal over
one half are the offending spans.

Only whole documents are labelled, so the tags to learn from are derived:
in toxic documents, words with a feature that clean documents have
significantly less often.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regmatch.llm.workspace import columns_but
from regmatch.session import ship_package

EDGES = re.compile(r"^[\W_]+|[\W_]+$")
#: Evidence, in units of log-likelihood, for a feature to mark words as toxic; one in 100,000 reaches it by chance.
EVIDENCE = 10.0
REACH = 6
STEPS, RATE, DECAY = 60, 0.5, 1e-3


def features(word: str) -> tuple[str, ...]:
    """What a word is judged by: itself and its beginnings of four to six letters."""
    word = EDGES.sub("", word).lower()
    return (word, *(f"{word[:n]}-" for n in (4, 5, 6) if len(word) > n)) if word else ()


@dataclass
class ToxicityModel:
    """``weights`` by feature; ``rest`` for words without any; log-odds of toxic after ``clean`` and ``toxic``; the ``curve``."""

    weights: dict[str, float]
    rest: float
    after_clean: float
    after_toxic: float
    curve: tuple[float, float]


class WordOdds(dict):
    """Each word's own log-odds, worked out once."""

    def __init__(self, model: ToxicityModel):
        self.model = model

    def __missing__(self, word: str) -> float:
        if len(self) > 500_000:
            self.clear()
        get = self.model.weights.get
        self[word] = odds = self.model.rest + sum(get(f, 0.0) for f in features(word))
        return odds


def _logit(p: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-p))


def marginals(odds: np.ndarray, lengths: np.ndarray, after_clean: float, after_toxic: float) -> tuple[np.ndarray, np.ndarray]:
    """Each word's probability to be toxic, and to be toxic together with the word before it.

    ``odds`` holds the log-odds of the words of all lines in a row.  A line
    begins as after a clean word.  One step handles the same position of every line that is long enough.
    """
    order = np.argsort(-lengths, kind="stable")
    starts, sizes = (np.cumsum(lengths) - lengths)[order], lengths[order]
    own, c, t = np.exp(np.clip(odds, -30, 30)), np.exp(after_clean), np.exp(after_toxic)
    ahead, behind = np.empty(len(odds)), np.ones(len(odds))
    steps = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(steps), side="left")  # lines longer than each position
    for i in range(steps):
        at = starts[:active[i]] + i
        past = ahead[at - 1] if i else 0.0
        ahead[at] = own[at] * (c + t * past) / (1 + past)
    for i in range(steps - 2, -1, -1):
        at = starts[:active[i + 1]] + i
        later = own[at + 1] * behind[at + 1]
        behind[at] = (1 + t * later) / (1 + c * later)
    both = ahead * behind
    first = np.zeros(len(odds), bool)
    first[starts[sizes > 0]] = True
    past, later = np.where(first, 0.0, np.roll(ahead, 1)), own * behind
    joint = past * t * later / (1 + past + (c + t * past) * later)
    return both / (1 + both), joint


def near_weights(odds: np.ndarray, lengths: np.ndarray, rest: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions within ``REACH`` words of one with weights of its own, and the lengths of their unbroken runs.

    Other words can't change these words' marginals by more than rounding,
    and are themselves far from toxic.
    """
    first = np.zeros(len(odds) + 1, bool)
    first[np.cumsum(lengths)] = first[0] = True
    edges = np.zeros(len(odds) + 1, np.int64)
    own = np.flatnonzero(odds != rest)
    np.add.at(edges, np.maximum(own - REACH, 0), 1)
    np.add.at(edges, np.minimum(own + REACH + 1, len(odds)), -1)
    at = np.flatnonzero(np.cumsum(edges[:-1]))
    start = np.flatnonzero(first[at] | (np.diff(at, prepend=-2) > 1))
    return at, np.diff(start, append=len(at))


def _lines(texts: list[str]) -> tuple[list[list[str]], np.ndarray]:
    """Words of every line, and the number of lines of each text."""
    lines, counts = [], []
    for text in texts:
        split = (text or "").split("\n")
        lines.extend(line.split() for line in split)
        counts.append(len(split))
    return lines, np.array(counts, np.int64)


def _coded(texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """The different words, each word's number among them, the words of every line, and the lines of each text."""
    codes: dict[str, int] = {}
    word, lengths, counts = array("i"), array("i"), []
    for text in texts:
        split = (text or "").split("\n")
        counts.append(len(split))
        for line in split:
            found = line.split()
            lengths.append(len(found))
            word.extend(codes.setdefault(w, len(codes)) for w in found)
    return list(codes), np.array(word, np.int32), np.array(lengths, np.int64), np.array(counts, np.int64)


def _toxic_features(bad: np.ndarray, good: np.ndarray, share: float) -> np.ndarray:
    """Which features toxic documents have significantly more often than clean ones, by the documents that have each."""
    rate = bad / (bad + good)
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.where(bad > 0, bad * np.log(rate / share), 0) + np.where(good > 0, good * np.log((1 - rate) / (1 - share)), 0)
    return (rate > (3 + share) / 4) & (gain > EVIDENCE)


def fit_toxicity(docs: DataFrame, labels: DataFrame | None = None, sample: int = 8_000) -> ToxicityModel:
    """Learns from ``text`` and ``toxic`` of about ``sample`` different texts, half of them toxic where there are enough.

    ``toxic`` is a column of ``docs`` or, by ``doc_id``, of ``labels``.
    Texts are chosen by their hash, and only those chosen are moved.  Copies of a text count once for each
    label, so that a text of many copies doesn't crowd out the others.
    Rows without a label teach nothing; without any toxic row every text
    scores low.
    """
    texts = docs.withColumn("text", F.coalesce("text", F.lit(""))).withColumn("key", F.xxhash64("text"))
    marks = texts if labels is None else texts.select("doc_id", "key").join(labels.select("doc_id", "toxic"), "doc_id")
    marks = marks.select("key", F.col("toxic").cast("int").alias("toxic")).where("toxic is not null")
    n = {r["toxic"]: r["n"] for r in marks.groupBy("toxic").agg(F.count_distinct("key").alias("n")).collect()}
    some = min(n.get(1, 0), sample // 2)
    below = lambda part: F.lit(min((1 << 63) - 1, int(part * (1 << 64)) - (1 << 63)))  # as many hashes as this part of all
    highest = F.when(F.col("toxic") == 1, below(some / max(1, n.get(1, 0)))).otherwise(below(min(1.0, (sample - some) / max(1, n.get(0, 0)))))
    few = F.broadcast(marks.where(F.col("key") <= highest).distinct())  # about ``sample`` rows
    chosen = texts.select("text", "key").join(few, "key").select("text", "toxic").distinct().toPandas().sort_values(["text", "toxic"], ignore_index=True)
    return learn(chosen["text"].tolist(), chosen["toxic"].to_numpy() == 1, n.get(1, 0) / max(1, sum(n.values())))


def learn(texts: list[str], toxic: np.ndarray, share: float) -> ToxicityModel:
    """The model of some labelled texts; ``share`` of all texts are toxic."""
    if not toxic.any() or toxic.all():
        return ToxicityModel({}, -10.0, 0.0, 0.0, (0.0, -5.0 if not toxic.any() else 5.0))
    words, word, lengths, counts = _coded(texts)
    codes: dict[str, int] = {}
    found = [[codes.setdefault(f, len(codes)) for f in features(w)] for w in words]
    owner, feature = np.repeat(np.arange(len(words)), [len(fs) for fs in found]), np.array(list(chain.from_iterable(found)), np.int64)
    text_of = np.repeat(np.repeat(np.arange(len(texts), dtype=np.int32), counts), lengths)
    ends = np.cumsum(np.bincount(text_of, minlength=len(texts)))
    holders = np.zeros((2, len(codes)), np.int64)  # clean and toxic documents that have each feature
    for part, y in zip(np.split(word, ends[:-1]), toxic):
        holders[int(y), list({f for w in np.unique(part).tolist() for f in found[w]})] += 1
    marked = _toxic_features(holders[1], holders[0], toxic.mean())
    names = [f for f, kept in zip(codes, marked) if kept]
    kept = marked[feature]
    owner, feature = owner[kept], (np.cumsum(marked) - 1)[feature[kept]]
    known = np.bincount(owner, minlength=len(words)) > 0
    tag = known[word] & toxic[text_of]
    at, lengths = near_weights(known[word].astype(float), lengths, 0.0)
    word, tag = word[at], tag[at]

    # Gradient steps on the log-likelihood of the tags, each weight with a step size of its own.
    first = np.zeros(len(word), bool)
    first[(np.cumsum(lengths) - lengths)[lengths > 0]] = True
    both = (tag & ~first & np.roll(tag, 1)).sum()
    weights, seen = np.zeros(len(names) + 3), np.full(len(names) + 3, 1e-8)
    weights[-3] = -3.0
    for _ in range(STEPS):
        own = weights[-3] + np.bincount(owner, weights[feature], minlength=len(words))
        p, joint = marginals(own[word], lengths, 0.0, weights[-1])
        off = tag - p
        slope = np.concatenate([np.bincount(feature, np.bincount(word, off, minlength=len(words))[owner], minlength=len(names)),
                                [off.sum(), 0.0, both - joint.sum()]]) - DECAY * weights
        seen += slope ** 2
        weights += RATE * slope / np.sqrt(seen)
    model = ToxicityModel({f: float(w) for f, w in zip(names, weights)}, float(weights[-3]), 0.0, float(weights[-1]), (1.0, 0.0))
    return ToxicityModel(model.weights, model.rest, 0.0, model.after_toxic, _curve(expected_by_parts(texts, WordOdds(model)), toxic, share))


def _curve(x: np.ndarray, toxic: np.ndarray, share: float) -> tuple[float, float]:
    """Slope and shift of the logistic curve from expected toxic words to the label, rows weighted to ``share``."""
    rows, weight = np.stack([x, np.ones(len(x))], 1), np.where(toxic, share / toxic.mean(), (1 - share) / (1 - toxic.mean()))
    at = np.zeros(2)
    for _ in range(25):
        p = _logit(rows @ at)
        slope = rows.T @ (weight * (toxic - p)) - 0.1 * at
        at += np.linalg.solve((rows * (weight * p * (1 - p))[:, None]).T @ rows + 0.1 * np.eye(2), slope)
    return float(at[0]), float(at[1])


def expected(texts: list[str], odds: WordOdds) -> np.ndarray:
    """Logarithm of the expected number of toxic words of each text, from -5 up."""
    lines, counts = _lines(texts)
    lengths = np.array([len(line) for line in lines], np.int64)
    own = np.fromiter(map(odds.__getitem__, chain.from_iterable(lines)), np.float64, int(lengths.sum()))
    at, runs = near_weights(own, lengths, odds.model.rest)
    p, _ = marginals(own[at], runs, odds.model.after_clean, odds.model.after_toxic)
    text_of = np.repeat(np.repeat(np.arange(len(counts)), counts), lengths)[at]
    return np.log(np.bincount(text_of, np.where(p > 0.05, p, 0), minlength=len(counts)) + np.exp(-5))


def expected_by_parts(texts: list[str], odds: WordOdds, part: int = 500) -> np.ndarray:
    """``expected``, holding the words of ``part`` texts at a time."""
    return np.concatenate([expected(texts[i:i + part], odds) for i in range(0, len(texts), part)] or [np.zeros(0)])


def toxic_spans(text: str, odds: WordOdds) -> list[dict[str, int]]:
    """Start and end of each run of toxic words, in characters."""
    spans: list[dict[str, int]] = []
    begin, rest = 0, odds.model.rest
    for line in text.split("\n"):
        words = line.split()
        own = np.fromiter(map(odds.__getitem__, words), np.float64, len(words))
        if (own != rest).any():
            found = [m.span() for m in re.finditer(r"\S+", line)]
            at, runs = near_weights(own, np.array([len(own)]), rest)
            p, _ = marginals(own[at], runs, odds.model.after_clean, odds.model.after_toxic)
            last = -2
            for i in at[p > 0.5].tolist():
                if i == last + 1:
                    spans[-1]["end"] = begin + found[i][1]
                else:
                    spans.append({"start": begin + found[i][0], "end": begin + found[i][1]})
                last = i
        begin += len(line) + 1
    return spans


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``spans``, the offending character ranges of ``text``.

    Null and empty texts have the score of a text without toxic words.
    Columns of ``docs`` that have these names are replaced.
    """
    ship_package(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("score double, spans array<struct<start: int, end: int>>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        odds = WordOdds(sent.value)
        slope, shift = sent.value.curve
        for batch in batches:
            texts = batch.tolist()
            x = expected_by_parts(texts, odds)
            spans = [toxic_spans(text, odds) if text and at > np.log(0.5) else [] for text, at in zip(texts, x)]
            yield pd.DataFrame({"score": _logit(slope * x + shift), "spans": spans})

    kept = columns_but(docs, "score", "spans")
    return docs.select(*kept, score("text").alias("__found")).select(*kept, "__found.score", "__found.spans")
