"""A training corpus from raw documents, in five steps.

Each step works on all the documents that the one before it kept; its
result is written as Parquet and read again before the next starts, so a
lost executor costs one step.  All steps but the last return the columns
of the input table.  ``run`` applies the steps to a folder's ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regmatch.llm import languages, line_index, mixing, near_duplicates, packing
from regmatch.llm.jobs import word_tokenizer
from regmatch.llm.workspace import numbered, saved


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rejects documents that no mixture of known languages explains; labels found in ``docs`` teach the model.

    Without any label, only documents without a letter go.
    """
    return languages.in_known_languages(docs, languages.fit_languages(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps a repeated line only in its first document; ``n_chars`` follows the text."""
    kept = line_index.drop_repeated_lines(docs, line_index.build_index(docs), counted=False)
    return kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, the one with the smallest id.

    Rows that share an id, or have none, are documents of their own; one
    without an id stays only if its whole group has none.
    """
    rows = numbered(docs, "numbered-documents")
    groups = near_duplicates.near_duplicate_groups(rows.select(F.col("__row").alias("doc_id"), "text"))
    members = saved(groups.select(F.col("doc_id").alias("__row"), "component_id").join(rows.select("__row", "doc_id"), "__row"), "group-members")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "__row"))
    kept = members.groupBy("component_id").agg(first["__row"].alias("__row"))
    repeats = members.join(kept, "__row", "left_anti").select("__row")
    return rows.join(repeats, "__row", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and drops documents so that every source meets its target weight."""
    return mixing.mixed_documents(docs).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents' tokens into sequences of at most 2048: a row per piece with its place."""
    return packing.pack_documents(docs, word_tokenizer())


STAGES = [
    ("language", keep_languages),
    ("lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All steps in a row over the ``documents`` of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
