"""Document fingerprints that tell how much two texts differ: invertible Bloom lookup sketches.

A text is the set of digests of its paragraphs, long ones cut into pieces.
A sketch has three tables of cells; every digest falls into one cell of
each, which keeps the number of its digests and their exclusive or.
Subtracting the sketches of two versions cancels all they share.  What is
left is peeled: a cell with a single digest reveals it, taking it out of
its other cells reveals more.  If cells stay full, the difference was too
large for the sketch, and the pair is tried again with a larger one.

Everything here is DataFrame functions.  The tables are peeled in turn, so
a digest is never found twice at once, and all rounds of a pair stay in
the task that holds it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regmatch.llm.workspace import saved

#: Cells of each of the three tables of a fingerprint, and how much larger each further try is.
CELLS, LARGER = 8, 12
TABLES, SWEEPS = 3, 4
PIECE = "[^\\n]{1,120}"


def digests(text: Column) -> Column:
    """The different 64-bit digests of a text's paragraphs; lines of over 120 characters count by pieces."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(PIECE), F.lit(0)), lambda p: F.xxhash64(p)))


def _check(digest: Column) -> Column:
    return F.xxhash64(digest, F.lit(1))


def _cell(digest: Column, table: int | Column, cells: int) -> Column:
    return F.pmod(F.xxhash64(digest, F.lit(2), table if isinstance(table, Column) else F.lit(table)), F.lit(cells))


def fingerprint(found: Column) -> Column:
    """The smallest sketch of a set of digests as text: for each cell its count and its digests' exclusive or."""
    def cell(i: Column) -> Column:
        held = F.filter(found, lambda d: _cell(d, F.floor(i / CELLS).cast("int"), CELLS) == i % CELLS)
        return F.concat_ws(":", F.hex(F.size(held)), F.hex(F.aggregate(held, F.lit(0).cast("long"), lambda a, d: a.bitwiseXOR(d))))

    return F.array_join(F.transform(F.sequence(F.lit(0), F.lit(TABLES * CELLS - 1)), cell), " ")


def differences(pairs: DataFrame, cells: int) -> DataFrame:
    """``pair, differing, whole``: digests in only one of ``a`` and ``b``, and whether all were recovered.

    ``pairs`` has ``pair`` (unique, and what the table is partitioned by)
    and the digest arrays ``a`` and ``b``.
    """
    signed = F.concat(F.transform("a", lambda d: F.struct(d.alias("d"), F.lit(1).alias("n"))),
                      F.transform("b", lambda d: F.struct(d.alias("d"), F.lit(-1).alias("n"))))

    def put(digest: Column, n: Column, table: int) -> Column:
        return F.struct((_cell(digest, table, cells) * TABLES + table).alias("cell"), n.cast("int").alias("n"),
                        digest.alias("d"), _check(digest).alias("c"))

    # Row -1 of a pair counts what was recovered.
    def summed(rows: DataFrame) -> DataFrame:
        return (rows.select("pair", "at.*").groupBy("pair", "cell")
                .agg(F.sum("n").cast("int").alias("n"), F.bit_xor("d").alias("d"), F.bit_xor("c").alias("c"))
                .where("cell < 0 or n != 0 or d != 0 or c != 0"))

    rows = pairs.select("pair", F.explode(signed).alias("s"))
    rows = summed(rows.select("pair", F.explode(F.array(*[put(F.col("s.d"), F.col("s.n"), t) for t in range(TABLES)])).alias("at")))
    for turn in range(TABLES * SWEEPS):
        table = turn % TABLES
        pure = (F.col("cell") >= 0) & (F.col("cell") % TABLES == table) & (F.abs("n") == 1) & (F.col("c") == _check(F.col("d")))
        zero = F.lit(0).cast("long")
        found = F.struct(F.lit(-1).cast("long").alias("cell"), F.lit(1).alias("n"), zero.alias("d"), zero.alias("c"))
        others = [put(F.col("d"), -F.col("n"), t) for t in range(TABLES) if t != table]
        rows = summed(rows.select("pair", F.explode(
            F.when(pure, F.array(found, *others)).otherwise(F.array(F.struct("cell", "n", "d", "c")))).alias("at")))
    return rows.groupBy("pair").agg(F.sum(F.when(F.col("cell") < 0, F.col("n")).otherwise(0)).alias("differing"),
                                    (F.max("cell") < 0).alias("whole"))


def likeness(pairs: DataFrame, cells: int = CELLS) -> DataFrame:
    """``pair, likeness``: shared digests of ``a`` and ``b`` over all of both, 0 to 1; 1 for two empty sets."""
    done = None
    left = pairs
    while True:
        tried = left.repartition("pair")
        found = differences(tried, cells)
        both = F.size("a") + F.size("b")
        out = tried.join(found, "pair", "left").select(
            "pair", F.coalesce("whole", F.lit(True)).alias("whole"),
            F.when(both == 0, 1.0).otherwise((both - F.coalesce("differing", F.lit(0))) / (both + F.coalesce("differing", F.lit(0)))).alias("likeness"))
        out = saved(out, "sketch-differences")
        right = out.where("whole").select("pair", "likeness")
        done = right if done is None else done.unionByName(right)
        failed = out.where("not whole").select("pair")
        if failed.isEmpty():
            return done
        left, cells = pairs.join(failed, "pair", "left_semi"), cells * LARGER


def neighbours(docs: DataFrame) -> DataFrame:
    """``key, next_key, doc_id, n_chars, copies``: the document after each one in descending order of id, the first after the last.

    ``docs`` has ``key``, ``doc_id`` and ``text``.  Ids without a value come
    last, rows that share an id in order of their key.  Rows that share a key
    are one document with ``copies``.
    """
    down = [F.col("doc_id").desc_nulls_last(), F.col("key")]
    rows = docs.groupBy("doc_id", "key", F.char_length("text").alias("n_chars")).agg(F.count("*").alias("copies"))
    rows = saved(rows.repartitionByRange(*down).withColumn("part", F.spark_partition_id()), "document-order")
    heads = rows.groupBy("part").agg(F.min_by("key", F.struct((-F.col("doc_id")).isNull(), -F.col("doc_id"), "key")).alias("head"))
    parts = Window.orderBy("part")  # one row per partition
    heads = heads.select("part", F.coalesce(
        F.lead("head").over(parts), F.first("head").over(parts.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("head"))
    after = F.lead("key").over(Window.partitionBy("part").orderBy(*down))
    return (rows.withColumn("after", after).join(F.broadcast(heads), "part")
            .select("key", F.coalesce("after", "head").alias("next_key"), "doc_id", "n_chars", "copies"))


def edited_digests(docs: DataFrame) -> DataFrame:
    """Digests of every text (``own``), its edited copy (``edit``) and the next text (``next``), one row per different document.

    ``docs`` has ``key``, ``doc_id`` and ``text``.  Texts cross the network
    once: both joins read them with the same columns, dealt by key.
    """
    texts = docs.select("key", "text").dropDuplicates(["key"])
    heads = neighbours(docs).join(texts.withColumnRenamed("key", "next_key"), "next_key").select(
        "key", "doc_id", "n_chars", "copies", F.left("text", F.floor(F.col("n_chars") / 3).cast("int")).alias("head"), digests(F.col("text")).alias("next"))
    edited = F.concat(F.left("text", (F.col("n_chars") - F.floor(F.col("n_chars") / 3)).cast("int")), "head")
    return texts.join(heads, "key").withColumn("edited", edited).select(
        "key", "doc_id", "copies", F.col("n_chars").cast("long"), F.sha2("edited", 256).alias("edited_sha256"),
        digests(F.col("text")).alias("own"), digests(F.col("edited")).alias("edit"), "next")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited copy, and how alike they and the next text are.

    The edited copy has the last third of the text replaced by the
    beginning of the next document in descending order of id.  Returns
    ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``.  A null text counts as empty; repeated rows
    each have a row.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("key", F.xxhash64("doc_id", "text"))
    rows = saved(edited_digests(docs), "document-digests")
    pairs = rows.select(F.explode(F.array(
        F.struct(F.struct("key", F.lit(0).alias("kind")).alias("pair"), F.col("own").alias("a"), F.col("edit").alias("b")),
        F.struct(F.struct("key", F.lit(1).alias("kind")).alias("pair"), F.col("own").alias("a"), F.col("next").alias("b")))).alias("p")).select("p.*")
    near = likeness(pairs).groupBy("pair.key").agg(
        F.max(F.when(F.col("pair.kind") == 0, F.col("likeness"))).alias("near_edited"),
        F.max(F.when(F.col("pair.kind") == 1, F.col("likeness"))).alias("near_next"))
    return rows.join(near, "key").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "doc_id", "n_chars", "edited_sha256", fingerprint(F.col("own")).alias("fingerprint"),
        fingerprint(F.col("edit")).alias("edited_fingerprint"), "near_edited", "near_next")
