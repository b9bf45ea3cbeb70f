"""Near-duplicate documents by min-max hashing.

A document is the set of its five-word shingles.  Every permutation of
the shingle hashes gives two signature values, its minimum and its
maximum, so half as many hash evaluations make a signature of the same
length.  Bands of the signature propose documents to compare:

1. documents of equal shingle sets are one class, which a single
   representative stands for from here on;
2. representatives that share a band, directly or through others, form a
   family;
3. the members of a large family are compared with a few of them, its
   pivots; the largest group this finds is settled;
4. a family is sorted by set size and cut into blocks; block pairs are
   compared in tasks of their own, on full sets, and give back only links
   that join groups not yet joined within the pair;
5. the links' connected components are the groups of near duplicates.

Two settled blocks are never paired, as their documents are in one group
already, nor are blocks whose set sizes differ too much to hold a link.  So
a large family of copies costs little more than one comparison with its
pivots, it is spread over many tasks, and no pair of documents is ever a
row.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regmatch.llm.hashing import LOWER, SPACE, StretchHash, mixed
from regmatch.llm.workspace import saved
from regmatch.operators.components import connected_components
from regmatch.session import ship_package
from regmatch.sources.workspace import job_dir

#: Share of the pairs right at the threshold that no band may propose, and the most bands to take for it.
MISSED, MOST_BANDS = 1e-4, 160
#: Documents of a family that are compared with each other in one task.
BLOCK = 256
#: Pivots of a large family, at most, for each class of set sizes.
PIVOTS = 16


class Shingler:
    """Sets of word shingles as sorted 64-bit hashes."""

    def __init__(self, words: int = 5):
        self.words, self.hash = words, StretchHash()

    def __call__(self, text: str | None) -> np.ndarray:
        """Distinct shingles; a text of fewer words is one shingle, one without words has none."""
        data = LOWER[np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)]
        inside = np.concatenate([[False], ~SPACE[data], [False]])
        start, end = np.flatnonzero(~inside[:-1] & inside[1:]), np.flatnonzero(inside[:-1] & ~inside[1:])
        words = self.hash.of(self.hash.sums(data), start, end)
        n = min(self.words, len(words))
        total = np.full(max(0, len(words) - n + 1) if n else 0, n, np.uint64)
        for i in range(n):
            total = mixed(total + words[i:len(words) - n + 1 + i])
        return np.unique(total)


def banding(percent: int) -> tuple[int, int]:
    """``(bands, rows)``: bands that miss at most ``MISSED`` of the pairs ``percent`` hundredths alike.

    Such a pair agrees in all rows of a band by chance ``likeness ** rows``.
    More rows propose fewer pairs in vain, so as many are taken as
    ``MOST_BANDS`` allow, up to eight; with two, any number of bands will do.
    """
    if percent >= 100:
        return 1, 8
    for rows in (8, 6, 4, 2):
        bands = math.ceil(math.log(MISSED) / math.log1p(-max(percent, 1) ** rows / 100 ** rows))
        if bands <= MOST_BANDS:
            break
    return bands, rows


def signature(shingles: np.ndarray, permutations: np.ndarray) -> np.ndarray:
    """Minimum and maximum of the shingles under each permutation."""
    if len(shingles) > 1 << 12:  # very long texts piece by piece
        parts = [signature(shingles[i:i + (1 << 12)], permutations) for i in range(0, len(shingles), 1 << 12)]
        half = len(permutations)
        return np.concatenate([np.min([p[:half] for p in parts], 0), np.max([p[half:] for p in parts], 0)])
    spread = (shingles >> np.uint64(32)).astype(np.uint32) * permutations[:, None]
    return np.concatenate([spread.min(1), spread.max(1)])


def band_keys(values: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key for each band of a signature.

    A band never takes both values of a permutation: in small sets they
    depend on each other, and two sets would agree less often than they are alike.
    """
    half = len(values) // 2
    values = np.concatenate([values[:half], np.roll(values[half:], 1)])
    keys = np.arange(1, bands + 1, dtype=np.uint64)
    for column in values.reshape(-1, bands).astype(np.uint64):
        keys = mixed(keys + column)
    return keys.view(np.int64)


def signed_documents(docs: DataFrame, percent: int = 80, words: int = 5) -> DataFrame:
    """``doc_id, n_shingles, digest, bands``: equal sets have equal digests; no bands for an empty set."""
    ship_package(docs.sparkSession)
    bands, height = banding(percent)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(words)
        permutations = (mixed(np.arange(1, bands * height // 2 + 1, dtype=np.uint64)) | np.uint64(1)).astype(np.uint32)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                s = shingler(text)
                keys = band_keys(signature(s, permutations), bands) if len(s) else None
                digest = int((np.bitwise_xor.reduce(s) ^ mixed(s.sum(keepdims=True))[0]).view(np.int64)) if len(s) else None
                rows.append((doc_id, len(s), digest, keys))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "digest", "bands"]).astype({"digest": "Int64"})

    # Ids travel as text, since pandas would round large ones beside a null.
    return docs.select(F.col("doc_id").cast("long").cast("string").alias("doc_id"), "text").mapInPandas(
        sign, "doc_id string, n_shingles long, digest long, bands array<long>").withColumn("doc_id", F.col("doc_id").cast("long"))


def links_between(left: list[np.ndarray], right: list[np.ndarray] | None, percent: int) -> list[tuple[int, int]]:
    """Links that join all sets reachable from each other; ``right`` None compares ``left`` with itself.

    A link needs ``100 * common >= percent * all`` shingles of two sets.
    Common shingles are counted for one set against all others at a time,
    and only against sets not yet in its group.
    """
    sets = left + (right or [])
    sizes = np.array([len(s) for s in sets])
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    by_value = np.argsort(column, kind="stable")
    holders, first = owner[by_value], np.searchsorted(column[by_value], np.arange(len(values) + 1))
    starts, group, links = np.concatenate([[0], np.cumsum(sizes)]), np.arange(len(sets)), []
    for i in range(len(left)):
        other = group != group[i]
        other[:i + 1 if right is None else len(left)] = False
        other &= (100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i]))
        if not other.any():
            continue
        mine = column[starts[i]:starts[i + 1]]
        lengths = first[mine + 1] - first[mine]
        at = np.repeat(first[mine] - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) + np.arange(lengths.sum())
        common = np.bincount(holders[at], minlength=len(sets))
        for j in np.flatnonzero(other & (100 * common >= percent * (sizes + sizes[i] - common))):
            if group[j] != group[i]:
                links.append((i, int(j)))
                group[group == group[j]] = group[i]
    return links


def near_duplicate_groups(docs: DataFrame, percent: int = 80, words: int = 5) -> DataFrame:
    """``doc_id, n_shingles, component_id``: the smallest id of the documents reachable over links.

    Two documents are linked when ``percent`` hundredths of all their
    shingles, at least, are common.  Null and empty texts, and texts of
    white space, have no shingles and no links.  Rows that share an id are
    linked; a row without an id belongs to the group of documents with its
    shingles, or to none (a null ``component_id``).
    """
    spark = docs.sparkSession
    signed = saved(signed_documents(docs, percent, words), "signatures")
    # One representative per shingle set; equal sets have equal bands, so any row's will do.
    classes = saved(signed.where("digest is not null").groupBy("digest", "n_shingles").agg(
        F.min("doc_id").alias("node"), F.min("bands").alias("bands")).where("node is not null"), "shingle-classes")
    shared = classes.select("node", F.explode("bands").alias("link"))
    families = connected_components(spark, classes.select("node").distinct(), shared, job_dir(spark, "families"))
    sizes = families.groupBy("label").agg(F.count("*").alias("members")).where("members > 1")
    members = saved(_sized(families.join(sizes, "label").join(classes.select("node", "n_shingles"), "node"), percent), "family-members")
    # The texts to compare cross the network once; both rounds of comparing read them from here.
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text")
    texts = saved(texts.join(members.select("node"), "node", "left_semi"), "family-texts")
    near = saved(_confirmed(texts, _pivot_blocks(members), percent, words), "pivot-links")
    large = members.where(F.col("members") > BLOCK)
    settled = _largest(large, _linked(large.select("node"), near, "pivot-groups"))
    rest = saved(_confirmed(texts, _blocks(members, settled), percent, words), "near-duplicate-links")
    found = _linked(classes.select("node").distinct(), near.unionByName(rest), "near-duplicates")
    labelled = classes.select("digest", F.col("n_shingles").alias("n"), "node").join(found, "node")
    return (signed.join(labelled, (F.col("n_shingles") == F.col("n")) & signed["digest"].eqNullSafe(labelled["digest"]), "left")
            .select("doc_id", "n_shingles", F.coalesce("label", "doc_id").alias("component_id")))


def _linked(nodes: DataFrame, links: DataFrame, name: str) -> DataFrame:
    """``node, label``: the connected components of ``nodes`` over links ``a, b``."""
    both = links.withColumn("link", F.xxhash64("a", "b"))
    edges = both.select(F.col("a").alias("node"), "link").unionByName(both.select(F.col("b").alias("node"), "link"))
    return connected_components(nodes.sparkSession, nodes, edges, job_dir(nodes.sparkSession, name))


def _sized(members: DataFrame, percent: int) -> DataFrame:
    """``members`` with ``at``, a class of set sizes; a link never crosses more than one class border.

    A small family is one class.
    """
    step = -np.log(min(percent, 99) / 100)
    size_class = F.when(F.col("members") > BLOCK, F.floor(F.log(F.col("n_shingles").cast("double")) / F.lit(step)))
    return members.withColumn("at", F.coalesce(size_class, F.lit(0)).cast("int"))


def _pair(at: Column, low: Column, next_at: Column, high: Column, side: Column) -> Column:
    """Place ``side`` of a pair of blocks: number ``low`` of class ``at`` and number ``high`` of class ``next_at``."""
    return F.struct(F.struct("label", at.alias("at"), low.alias("low"), next_at.alias("next"), high.alias("high")).alias("pair"),
                    side.cast("int").alias("side"))


def _pivot_blocks(members: DataFrame) -> DataFrame:
    """``node, pair, side``: the blocks of large families, each with the pivots of its own class and the one below."""
    large = members.where(F.col("members") > BLOCK)
    parts = large.groupBy("label", "at").agg(F.ceil(F.count("*") / F.lit(BLOCK)).cast("int").alias("parts"))
    slot = F.pmod(F.xxhash64("node", F.lit("pivot")), F.lit(PIVOTS))
    pivots = large.groupBy("label", "at", slot.alias("slot")).agg(F.min("node").alias("node"))
    near = pivots.withColumn("at", F.explode(F.array(F.col("at"), F.col("at") + 1))).join(parts, ["label", "at"])
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    at, no_block = F.col("at"), F.lit(-1)
    blocks = large.join(parts, ["label", "at"]).select("node", _pair(at, own, at, no_block, F.lit(0)).alias("in"))
    beside = near.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "node", _pair(at, F.col("part"), at, no_block, F.lit(1)).alias("in"))
    return blocks.unionByName(beside).select("node", "in.pair", "in.side")


def _largest(members: DataFrame, groups: DataFrame) -> DataFrame:
    """``node``: the members of each family's largest group."""
    grouped = members.select("node", "label").join(groups.select("node", F.col("label").alias("group")), "node")
    sizes = grouped.groupBy("label", "group").agg(F.count("*").alias("n"))
    return grouped.join(sizes.groupBy("label").agg(F.max_by("group", F.struct("n", "group")).alias("group")), ["label", "group"]).select("node")


def _blocks(members: DataFrame, settled: DataFrame) -> DataFrame:
    """``node, pair, side``: each family member in every pair of blocks that may hold new links of it.

    Each class of a family is cut into blocks by a hash, the ``settled``
    members first, then the others.  A block meets those of its own and of
    the next class, but no settled block meets another one.
    """
    rows = members.join(settled.withColumn("settled", F.lit(True)), "node", "left").withColumn("settled", F.col("settled").isNotNull())

    def blocks_of(rows: Column) -> Column:
        return F.ceil(F.count_if(rows) / F.lit(BLOCK)).cast("int")

    counts = rows.groupBy("label", "at").agg(blocks_of(F.col("settled")).alias("done"), blocks_of(~F.col("settled")).alias("open"))
    by_family = counts.groupBy("label").agg(F.map_from_entries(F.collect_list(F.struct("at", F.struct("done", "open")))).alias("parts"))
    rows, hashed = rows.join(by_family, "label"), F.xxhash64("node")
    parts = F.element_at("parts", F.col("at"))
    rows = rows.withColumn("own", F.when(F.col("settled"), F.pmod(hashed, parts["done"]))
                           .otherwise(parts["done"] + F.pmod(hashed, parts["open"])).cast("int"))

    def of(at: Column) -> Column:
        """The blocks of a class that a member has to meet."""
        parts = F.element_at("parts", at)
        start, end = F.when(F.col("settled"), parts["done"]).otherwise(0), parts["done"] + parts["open"]
        return F.when(end > start, F.sequence(start, end - 1)).otherwise(F.array().cast("array<int>"))

    at, own = F.col("at"), F.col("own")
    same = F.transform(of(at), lambda q: _pair(at, F.least(own, q), at, F.greatest(own, q), own > q))
    above = F.transform(of(at + 1), lambda q: _pair(at, own, at + 1, q, F.lit(0)))
    below = F.transform(of(at - 1), lambda q: _pair(at - 1, q, at, own, F.lit(1)))
    return rows.select("node", F.explode(F.concat(same, above, below)).alias("in")).select("node", "in.pair", "in.side")


def _confirmed(texts: DataFrame, blocks: DataFrame, percent: int, words: int) -> DataFrame:
    """``a, b``: links between the documents of each pair of blocks, checked on whole sets."""

    def confirm(rows: pd.DataFrame) -> pd.DataFrame:
        rows, shingler = rows.sort_values("side", kind="stable"), Shingler(words)
        sets, nodes, cut = [shingler(text) for text in rows["text"]], rows["node"].to_numpy(), int((rows["side"] == 0).sum())
        own = rows["own"].iloc[0]
        links = links_between(sets, None, percent) if own else links_between(sets[:cut], sets[cut:], percent)
        return pd.DataFrame([(nodes[i], nodes[j]) for i, j in links], columns=["a", "b"], dtype="int64")

    own = (F.col("pair.at") == F.col("pair.next")) & (F.col("pair.low") == F.col("pair.high"))
    return (blocks.join(texts, "node").withColumn("own", own)
            .groupBy("pair").applyInPandas(confirm, "a long, b long"))
