"""Mixing sources to target weights by subset-sum budget fitting.

Every source gets a budget of words.  As many whole passes over the
source as fit are taken as they are; what is left of the budget is met by
a subset of its documents.  Documents are counted by exact length, since
those of one length are alike for the budget.  Each length first gives its
fair share; the longest documents that fit then shrink the rest to a few
thousand words, and bounded-knapsack dynamic programming over the length
counts finds the subset that comes nearest to it.  Which documents of a
length are taken is decided by a seeded hash, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regmatch.llm.workspace import numbered, saved
from regmatch.session import ship_package

WORDS = r"[^\x20\x09-\x0D]+"
#: The last words of a budget, which dynamic programming fits exactly.
EXACT = 1 << 14
#: Documents of one source and length are ranked within so many parts.
PARTS = 256


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size``.

    Sources in code-point order, null last, take ``weights`` in turn and
    share ``share`` times all words.  No target exceeds ``most`` times its
    source; what is above is shared again by weight.  Each window holds one
    row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights) + 1
    rows = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")))
    rows = rows.withColumn("cap", F.col("source_size") * float(most))
    # By rising cap per weight the first sources are the capped ones; the others share what these leave.
    rising = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = rising.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    budget = F.sum("source_size").over(everything) * float(share)
    level = ((budget - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    rows = rows.withColumn("level", level)
    rows = rows.withColumn("turn", F.row_number().over(rising))
    free = F.min(F.when(F.col("cap") > F.col("level") * F.col("weight"), F.struct("turn", "level"))).over(everything)
    return rows.withColumn("free", free["level"]).select(
        "source", "source_size",
        F.least("cap", F.coalesce(F.col("free") * F.col("weight"), F.col("cap"))).alias("target"))


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come nearest to ``budget``, not above it.

    ``lengths`` are distinct and positive; never more than ``counts``.
    """
    total = int((lengths * counts).sum())
    if budget >= total:
        return counts.copy()
    take = np.floor(counts * (budget / total)).astype(np.int64)
    rest = budget - int((take * lengths).sum())
    order = np.argsort(-lengths)
    for i in order:
        if rest <= EXACT:
            break
        more = min(int(counts[i] - take[i]), (rest - EXACT) // int(lengths[i]) or rest // int(lengths[i]))
        take[i] += more
        rest -= more * int(lengths[i])
    for i in order[::-1]:  # the shortest documents are left to the last step, which needs them most
        if rest + take[i] * lengths[i] > EXACT:
            break
        rest += int(take[i] * lengths[i])
        take[i] = 0
    # Bit s of ``sums`` is set if some documents left add up to s words; a step adds 1, 2, 4, ... of a length.
    sums, mask, steps = 1, (1 << rest + 1) - 1, []
    for i in order:
        left, group = min(int(counts[i] - take[i]), rest // int(lengths[i])), 1
        while left > 0 and not sums >> rest & 1:
            group = min(group, left)
            steps.append((i, group, sums))
            sums = (sums | sums << group * int(lengths[i])) & mask
            left, group = left - group, group * 2
    reached = sums.bit_length() - 1
    for i, group, earlier in reversed(steps):
        if not earlier >> reached & 1:
            take[i] += group
            reached -= group * int(lengths[i])
    return take


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                seed: int = 17, also: Sequence[str] = ()) -> DataFrame:
    """How often each document enters the mix.

    Returns ``doc_id, source, size, source_size, target, copies``: words
    of the text (null: 0), of its source and of the source's budget, and
    the whole number of times the mix takes the document; and the columns
    ``also`` of ``docs``.  Rows that share an id are documents of their own.
    An empty table gives an empty one.
    """
    ship_package(docs.sparkSession)
    size = F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long")
    part = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(PARTS)).cast("int")
    sized = saved(docs.select("doc_id", "source", size.alias("size"), part.alias("part"), *also), "document-sizes")
    by_part = sized.groupBy("source", "size", "part").agg(F.count("*").alias("n"))
    lengths = by_part.groupBy("source", "size").agg(F.sum("n").alias("n"))
    sources = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = saved(source_targets(sources, weights, share, most), "source-targets")

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("size", ignore_index=True)
        target, whole = int(round(rows["target"][0])), int(rows["source_size"][0])
        passes = target // whole if whole else 0
        used = (rows["size"] > 0).to_numpy()
        extra = np.zeros(len(rows), np.int64)
        extra[used] = fit_budget(rows["size"].to_numpy()[used], rows["n"].to_numpy()[used], target - passes * whole)
        return rows.assign(passes=passes * used, extra=extra)[["source", "size", "source_size", "target", "passes", "extra"]]

    plan = _join(lengths, targets, ["source"]).groupBy("source").applyInPandas(
        fit, "source string, size long, source_size long, target double, passes long, extra long")
    # A document is taken once more if its seeded rank within its source and length is below ``extra``.
    earlier = Window.partitionBy("source", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    quota = _join(by_part, plan, ["source", "size"]).withColumn(
        "extra", F.col("extra") - F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    rank = F.row_number().over(Window.partitionBy("source", "size", "part").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", *also))
    ranked = sized.withColumn("rank", rank)
    return _join(ranked, saved(quota, "mixing-quota"), ["source", "size", "part"]).select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("passes") + (F.col("rank") <= F.col("extra")).cast("long")).alias("copies"), *also)


def _join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join where a null key equals a null key; keeps the left side's keys."""
    other = right.select(*[F.col(c).alias(f"__{c}" if c in keys else c) for c in right.columns])
    same = [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys]
    return left.join(other, same).drop(*[f"__{k}" for k in keys])


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: ``docs`` with every document repeated as often as it is taken.

    Rows that share an id, or have none, are documents of their own.
    Documents of no words or outside the budget go.
    """
    rows = numbered(docs, "documents-to-mix")
    copies = mix_sources(rows, also=["__row"], **settings).where("copies > 0").select("__row", F.col("copies").alias("__copies"))
    return (rows.join(copies, "__row").withColumn("__copies", F.explode(F.sequence(F.lit(1), F.col("__copies").cast("int"))))
            .drop("__copies", "__row"))
