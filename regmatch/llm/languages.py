"""Languages of a document as a mixture.

Each language has a distribution of hashed character trigrams, learned
from labelled texts.  A document's trigrams are taken as drawn from a
mixture of languages; expectation-maximisation estimates the shares.  The
set of languages is chosen by penalised likelihood: the likeliest are
added one by one for as long as the gain in log-likelihood is worth more
than a further parameter, half the logarithm of the number of trigrams.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regmatch.llm.hashing import LOWER
from regmatch.llm.workspace import columns_but
from regmatch.session import ship_package

BINS = 1 << 15
LETTER = re.compile(r"[^\W\d_]")
#: Each byte of a letter as it is, in lower case; all other ASCII as a space.
LETTERS = np.array([b if b > 127 or 97 <= b <= 122 else 32 for b in LOWER], np.uint32)
ROUNDS, SETTLED = 20, 1e-3
#: A text is in no known language if even trigrams explain it better than the languages do by so much log-likelihood.
FOREIGN = 20.0
#: Added to a language's count of every trigram.
SMOOTHING = 0.05


@dataclass
class LanguageModel:
    """``likelihoods``: a row per trigram bin, a column per language of ``names``."""

    names: list[str]
    likelihoods: np.ndarray


def trigrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The different trigram bins of a text and how often each occurs."""
    data = LETTERS[np.frombuffer(f" {text} ".encode("utf-8", "surrogatepass"), np.uint8)]
    data = data[(data != 32) | np.concatenate([[True], data[:-1] != 32])]  # one space between words
    grams = (data[:-2] << np.uint32(16) | data[1:-1] << np.uint32(8) | data[2:]) * np.uint32(0x9E3779B1) >> np.uint32(17)
    counts = np.bincount(grams, minlength=1)
    bins = np.flatnonzero(counts)
    return bins, counts[bins]


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Learns from the ``text`` and ``lang`` of all rows, so that no language is too rare to be learned.

    Rows without a text or label teach nothing.
    """
    ship_package(labelled.sparkSession)
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                bins, n = trigrams(text)
                total.setdefault(lang, np.zeros(BINS, np.int64))[bins] += n
        for lang, counts in total.items():
            bins = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": lang, "bin": bins, "n": counts[bins]})

    counted = labelled.mapInPandas(count, "lang string, bin int, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(counted["lang"].unique())
    table = np.full((BINS, len(names)), SMOOTHING)
    table[counted["bin"], np.searchsorted(names, counted["lang"])] += counted["n"]
    return LanguageModel(names, (table / table.sum(0)).astype(np.float32))


def mixture(likelihoods: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
    """The shares of the languages (columns) and the log-likelihood, by expectation-maximisation."""
    shares = np.full(likelihoods.shape[1], 1 / likelihoods.shape[1])
    if len(shares) > 1:
        total = counts.sum()
        for _ in range(ROUNDS):
            before = shares
            shares = before * ((counts / (likelihoods @ before)) @ likelihoods) / total
            if abs(shares - before).max() < SETTLED:
                break
    return shares, float(counts @ np.log(likelihoods @ shares))


def has_letter(text: str | None) -> bool:
    """True for a letter of any script; signs such as a half or a superscript two are none."""
    return any(found[0].isalpha() for found in LETTER.finditer(text or ""))


def is_known(text: str, model: LanguageModel) -> bool:
    """False if the best mixture of all languages explains the text clearly worse than trigrams of equal frequency."""
    bins, counts = trigrams(text)
    _, explained = mixture(model.likelihoods[bins].astype(np.float64), counts)
    return explained + counts.sum() * np.log(BINS) > -FOREIGN


def languages_of(text: str, model: LanguageModel) -> list[tuple[str, float]]:
    """The text's languages with their shares, largest first."""
    bins, counts = trigrams(text)
    likelihoods = model.likelihoods[bins].astype(np.float64)
    shares, _ = mixture(likelihoods, counts)
    order, penalty = np.argsort(-shares), np.log(counts.sum() + 1) / 2
    found, best = mixture(likelihoods[:, order[:1]], counts)
    for n in range(2, len(order) + 1):
        more, gained = mixture(likelihoods[:, order[:n]], counts)
        if gained - best <= penalty:
            break
        found, best = more, gained
    return sorted(((model.names[i], float(s)) for i, s in zip(order, found)), key=lambda x: -x[1])


def in_known_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` whose ``text`` is in languages of the model, mixed or not.

    Null texts and those without a letter go, as do texts in other
    languages and noise.  Very short texts tell too little to be sent away.
    With a model that learned nothing every text with a letter stays.
    """
    ship_package(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("boolean")
    def known(texts: pd.Series) -> pd.Series:
        return pd.Series([has_letter(text) and (not sent.value.names or is_known(text, sent.value)) for text in texts], dtype=bool)

    return docs.where(known("text"))


def document_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (its share, 0 to 1) and ``shares``, all languages found.

    A text that is null or has no letter is ``und`` with score 0.  With a
    model that learned nothing every text is.  Columns of ``docs`` that have
    these names are replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    sent = spark.sparkContext.broadcast(model)

    @F.pandas_udf("array<struct<lang: string, share: double>>")
    def predict(texts: pd.Series) -> pd.Series:
        known = sent.value
        return pd.Series([[{"lang": lang, "share": share} for lang, share in languages_of(text, known)]
                          if known.names and has_letter(text) else [] for text in texts])

    return (docs.select(*columns_but(docs, "shares", "lang_pred", "score"), predict("text").alias("shares"))
            .withColumn("lang_pred", F.coalesce(F.try_element_at("shares", F.lit(1))["lang"], F.lit("und")))
            .withColumn("score", F.coalesce(F.try_element_at("shares", F.lit(1))["share"], F.lit(0.0))))
