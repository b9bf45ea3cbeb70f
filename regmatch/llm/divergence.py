"""Which sources of a language write unlike the others, and by which terms.

Every source of a language gives each of the language's common terms a
smoothed share of its text.  Two sources, or a source and the whole language,
diverge by the terms whose shares differ.

Terms are counted per source before any shuffle.  To find the terms that set a
source apart, each task keeps only those that fewer than k others dominate: no
less frequent in the source, no more frequent in the language, and earlier in
order.  The dominating ones rank before a term whatever the totals are, so what
a task drops can't be among the first k.  What tasks keep is merged the same
way and then ranked exactly.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regmatch.llm.hashing import LOWER
from regmatch.llm.workspace import saved
from regmatch.session import ship_package

#: A term of lower-cased UTF-8 text: letters and everything beyond ASCII.
TERM = re.compile(rb"[a-z\x80-\xff]+")
SHARES = 1_000_000_000
#: Different terms that a task counts before it passes the counts on.
HELD = 500_000
#: Terms that a task gathers before it looks for those to keep, and how many it compares with the others at a time.
GATHERED, STRIP = 100_000, 64
_LOWER = LOWER.tobytes()


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, n_docs`` from ``lang, source, text``, several rows a term; an empty term marks each source."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        for batch in batches:
            for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
                n, n_docs = held.setdefault((lang, source), (Counter(), Counter()))
                terms = TERM.findall(text.translate(_LOWER))
                n.update(terms)
                n_docs.update(iter(dict.fromkeys(terms)))  # in order, so that both counters list their terms alike
            if sum(len(n) for n, _ in held.values()) > HELD:
                yield from _rows(held)
                held = {}
        yield from _rows(held)

    return docs.select("lang", "source", F.col("text").cast("binary")).mapInPandas(
        count, "lang string, source string, term string, n long, n_docs long")


def _rows(held: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pd.DataFrame]:
    for (lang, source), (n, n_docs) in held.items():
        yield pd.DataFrame({"lang": lang, "source": source, "term": b"\n".join([b"", *n]).decode().split("\n"),
                            "n": [0, *n.values()], "n_docs": [0, *n_docs.values()]})


def share(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in billionths, 1 at least; exact for counts of any size."""
    part, whole = (n + 2).cast("decimal(19,0)") * F.lit(SHARES).cast("decimal(10,0)"), total + 2 * terms
    return 1 + F.call_function("div", part, whole.cast("decimal(19,0)"))


def difference(p: Column, q: Column) -> Column:
    """How much two shares differ: their squared difference by their sum."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def undominated(rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The rows that fewer than ``k`` others dominate in higher ``n``, lower ``lang_n`` and earlier ``term``."""
    rows = rows.sort_values(["n", "lang_n", "term"], ascending=[False, True, True], kind="stable")
    rows = rows[rows.groupby(["n", "lang_n"]).cumcount() < k]
    lang_n, place = rows["lang_n"].to_numpy(), np.argsort(np.argsort(rows["term"].to_numpy(object)))
    kept = np.zeros(0, np.int64)
    for at in range(0, len(rows), STRIP):  # all that dominate a row come before it, k of them among the kept ones if there are k
        strip = np.arange(at, min(at + STRIP, len(rows)))
        others, row = np.concatenate([kept, strip]), strip[:, None]
        above = (lang_n[others] <= lang_n[row]) & (place[others] < place[row]) & (others < row)
        kept = np.concatenate([kept, strip[above.sum(1) < k]])
    return rows.iloc[kept]


def undominated_of_sources(batches: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """``undominated`` rows of each source; many batches are gathered before the kept rows are gone through again."""
    held, size, kept = [], 0, 0

    def best() -> list[pd.DataFrame]:
        return [undominated(found, k) for _, found in pd.concat(held).groupby(["lang", "source"])]

    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size > 2 * kept + GATHERED:
            held = best()
            size = kept = sum(map(len, held))
    if held:
        yield from best()


def skyband(rows: DataFrame, k: int) -> DataFrame:
    """Per task and source, the terms that fewer than ``k`` others there dominate."""
    return rows.mapInPandas(lambda batches: undominated_of_sources(batches, k), rows.schema)


def source_divergence(docs: DataFrame, least_docs: int = 10, k: int = 10) -> DataFrame:
    """``lang, source, part, item, value, rank``: what sets each source of a language apart.

    Part ``pair`` has a row for each other source of the language: how much the
    two differ over all terms in at least ``least_docs`` of the language's
    documents.  Part ``term`` has the ``k`` such terms that the source uses
    most above the whole language.  Null languages, sources and texts count
    as empty ones.  A source without terms has pairs but no terms; where a
    language has no common term, its pairs are 0.
    """
    text = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = saved(term_counts(text).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs")), "term-counts")
    common = saved(counts.where("term != ''").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("n_docs").alias("n_docs"))
                   .where(F.col("n_docs") >= least_docs).drop("n_docs"), "common-terms")
    used = saved(counts.drop("n_docs").join(common, ["lang", "term"]), "source-terms")
    langs = common.groupBy("lang").agg(F.sum("lang_n").alias("lang_total"), F.count("*").alias("terms"))
    sources = saved(counts.where("term = ''").select("lang", "source")
                    .join(used.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
                    .join(langs, "lang", "left").na.fill(0), "source-totals")
    found = _pairs(used, sources).unionByName(_terms(used, sources, k))
    best = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (found.withColumn("rank", F.row_number().over(best)).where(f"part = 'pair' or rank <= {k}")
            .select("lang", "source", "part", "item", "value", "rank"))


def _terms(used: DataFrame, sources: DataFrame, k: int) -> DataFrame:
    """The terms that may be among the first ``k`` of each source, with their values."""
    p, q = share(F.col("n"), F.col("total"), F.col("terms")), share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    above = used.join(sources, ["lang", "source"]).withColumn("p", p).withColumn("q", q).where("p > q")
    first = skyband(above.select("lang", "source", "term", "n", "lang_n", "p", "q"), k)
    return skyband(first.repartition("lang", "source"), k).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), difference(F.col("p"), F.col("q")).alias("value"))


def _pairs(used: DataFrame, sources: DataFrame) -> DataFrame:
    """Every two sources of a language and how much they differ; each task adds up its own terms."""
    of_lang = sources.groupBy("lang", "terms").agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("sources"))
    rows = used.groupBy("lang", "term").agg(F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("n")).join(of_lang, "lang")
    n = lambda source: F.coalesce(F.try_element_at("n", source["source"]), F.lit(0))
    shares = F.transform("sources", lambda source: share(n(source), source["total"], F.col("terms")))

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, sums = {}, {}
        for batch in batches:
            for lang, found in batch.groupby("lang"):
                p = np.stack(found["p"])
                if lang not in sums:
                    names[lang], sums[lang] = found["names"].iloc[0], np.zeros((p.shape[1],) * 2, np.int64)
                for i in range(p.shape[1]):
                    sums[lang][i] += ((p - p[:, i:i + 1]) ** 2 // (p + p[:, i:i + 1])).sum(0)
        for lang, total in sums.items():
            for name, values in zip(names[lang], total):
                yield pd.DataFrame({"lang": lang, "source": name, "item": names[lang], "value": values})

    summed = rows.select("lang", F.col("sources.source").alias("names"), shares.alias("p")).mapInPandas(
        add, "lang string, source string, item string, value long")
    each = of_lang.select("lang", F.explode("sources.source").alias("source"), F.col("sources.source").alias("others"))
    none = each.select("lang", "source", F.explode("others").alias("item"), F.lit(0).cast("long").alias("value"))
    return (none.unionByName(summed).where("source != item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
            .select("lang", "source", F.lit("pair").alias("part"), "item", "value"))
