"""Linking holder and payer records that denote the same person or company.

The owner register records holders (tax id, name) and the fee roll records
payers.  The same person shows up with differing spellings: tax ids in
lower case or with stray spaces, names with or without accents, in title
case, with an "and other heirs" suffix, and sometimes without a tax id.

Records are first reduced to distinct identities per register: (source,
normalised tax id, normalised name), with their row counts.  Two identities
are linked when they share

* the normalised tax id, or
* the normalised name, unless that name is carried by two or more distinct
  well-formed tax ids (homonyms: a name alone does not tell them apart).

Linked identities form entities: the connected components of the
identity-key graph (``operators.components``), found without pairing the
identities of a key, so a tax id shared by a large share of all rows costs
no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regmatch.functions.taxid import tax_id_is_valid
from regmatch.functions.text import clean_name
from regmatch.operators.components import connected_components
from regmatch.plans.extracts import cleaned
from regmatch.sources.workspace import job_dir

HOLDER, PAYER = "holder", "payer"
RECORD = "record_id"
_NUMBER = "__number"

# Suffix added to a holder's name when the right is shared with unnamed heirs
# ("and other heirs of ..."); it is not part of the person's name.
HEIRS_SUFFIX = r"\s+Y\s+OTROS(\s.*)?$"


def tax_id_key(c: Column | str) -> Column:
    """Tax id in upper case without spaces, dots or hyphens; NULL when nothing is left."""
    c = F.col(c) if isinstance(c, str) else c
    t = F.regexp_replace(F.upper(c), r"[\s.\-]", "")
    return F.when(t != "", t)


def name_key(c: Column | str) -> Column:
    """Name cleaned (upper case, accents folded, spaces collapsed), punctuation and heirs suffix removed."""
    n = clean_name(F.col(c) if isinstance(c, str) else c)
    n = F.regexp_replace(F.regexp_replace(n, r"[.,;]", " "), HEIRS_SUFFIX, "")
    n = F.trim(F.regexp_replace(n, r"\s+", " "))
    return F.when(n != "", n)


def identity_records(owners_raw: DataFrame, roll_raw: DataFrame) -> DataFrame:
    """Distinct (source, tax_id, name) identities with rows and their most frequent raw name."""
    holders = cleaned(owners_raw).select(F.lit(HOLDER).alias("source"), F.col("tit_nif").alias("raw_id"),
                                         F.col("tit_apenom").alias("raw_name"))
    payers = cleaned(roll_raw).select(F.lit(PAYER).alias("source"), F.col("NIF_SP_OT").alias("raw_id"),
                                      F.col("Nombre_SP").alias("raw_name"))
    rows = holders.unionByName(payers).select(
        "source", tax_id_key("raw_id").alias("tax_id"), name_key("raw_name").alias("name"), "raw_name")
    rows = rows.where(F.col("tax_id").isNotNull() | F.col("name").isNotNull())
    per_spelling = rows.groupBy("source", "tax_id", "name", "raw_name").agg(F.count(F.lit(1)).alias("__n"))
    order = F.when(F.col("raw_name").isNotNull(),
                   F.struct((-F.col("__n")).alias("a"), F.col("raw_name").alias("b")))
    out = per_spelling.groupBy("source", "tax_id", "name").agg(
        F.sum("__n").alias("n_rows"), F.min_by("raw_name", order).alias("spelling"))
    record = F.concat_ws("|", "source", F.coalesce("tax_id", F.lit("")), F.coalesce("name", F.lit("")))
    return out.select(record.alias(RECORD), "source", "tax_id", tax_id_is_valid(F.col("tax_id")).alias("tax_id_valid"),
                      "name", "spelling", "n_rows")


def identity_links(records: DataFrame) -> DataFrame:
    """(record_id, link) memberships: the tax id, and the name unless homonyms share it."""
    by_id = records.where(F.col("tax_id").isNotNull()).select(RECORD, F.concat(F.lit("T:"), "tax_id").alias("link"))
    ids_per_name = records.where(F.col("name").isNotNull()).groupBy("name").agg(
        F.count_distinct(F.when(F.col("tax_id_valid"), F.col("tax_id"))).alias("__ids"))
    names = records.join(ids_per_name.where(F.col("__ids") <= 1), "name").select(
        RECORD, F.concat(F.lit("N:"), "name").alias("link"))
    return by_id.unionByName(names)


def holder_identity_resolution(spark: SparkSession, owners_raw: DataFrame, roll_raw: DataFrame,
                               work: str | None = None) -> DataFrame:
    """Every identity with its entity: the smallest record id of the linked identities.

    Also reports per entity how many identities, distinct tax ids and
    registers it spans, so holder-payer links are the entities with both.
    Identities are linked by number, since every round of linking moves them
    several times and their record ids are long.
    """
    work = work or job_dir(spark, "holder_identity_resolution")
    records = identity_records(owners_raw, roll_raw).withColumn(_NUMBER, F.monotonically_increasing_id())
    records.write.parquet(f"{work}/records")
    records = spark.read.parquet(f"{work}/records")
    links = identity_links(records.withColumn(RECORD, F.col(_NUMBER))).withColumnRenamed(RECORD, _NUMBER)
    labels = connected_components(spark, records.select(_NUMBER), links, f"{work}/components", node=_NUMBER)
    stats = records.select(_NUMBER, RECORD, "source", "tax_id").join(labels, _NUMBER).groupBy("label").agg(
        F.min(RECORD).alias("entity_id"),
        F.count(F.lit(1)).alias("entity_records"),
        F.count_distinct("tax_id").alias("entity_tax_ids"),
        F.size(F.collect_set("source")).cast("long").alias("entity_sources"))
    return records.join(labels.join(stats, "label"), _NUMBER).select(
        RECORD, "source", "tax_id", "tax_id_valid", "name", "spelling", "n_rows", "entity_id",
        "entity_records", "entity_tax_ids", "entity_sources")
