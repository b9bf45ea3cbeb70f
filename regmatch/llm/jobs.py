"""One job per operator over a data folder: each takes a session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regmatch.llm import (divergence, languages, line_index, mixing, near_duplicates, packing, repeated_passages, resampling, search, simhash,
                          sketches, token_files, toxicity)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def word_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def held_out() -> Column:
    """True for the fifth of all documents, by the crc32 of their id, that no model learns from."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packs all documents into sequences of at most 2048 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), word_tokenizer())


def token_files_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents to binary token files and lists what the files hold."""
    return token_files.token_file_index(_table(spark, data_dir, "documents"), word_tokenizer())


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mixes the sources of all documents to weights 5, 2, 1 and lists the words taken of each document."""
    return mixing.mix_sources(_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def near_duplicates_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups all documents whose five-word shingles agree by 85 percent or more; the smallest id is kept."""
    return near_duplicates.near_duplicate_groups(_table(spark, data_dir, "documents"), percent=85).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))


def drop_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keeps every line of ten characters or more only in the first document that holds it."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    kept = line_index.drop_repeated_lines(docs, line_index.build_index(docs))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicts the main language of every document; learns from the labels of four fifths of them."""
    docs = _table(spark, data_dir, "documents")
    model = languages.fit_languages(docs.where(~held_out()))
    return languages.document_languages(docs.select("doc_id", "text", held_out().alias("held_out")), model).select(
        "doc_id", "held_out", "lang_pred", "score")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every document's toxicity; learns from the labels of four fifths of the documents."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", held_out().alias("held_out"))
    labels = _table(spark, data_dir, "labels").select("doc_id", "toxic")
    model = toxicity.fit_toxicity(docs.where("not held_out"), labels)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints all documents and tells how near each is to an edited copy and to the next document."""
    return sketches.compare_with_edits(_table(spark, data_dir, "documents"))


def cut_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cuts every passage of 50 bytes or more that a document of a smaller id has as well."""
    return repeated_passages.cut_repeated(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents most like each document whose id is divisible by 100, by BM25 over all documents."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return search.search(docs, docs.where("doc_id % 100 = 0").withColumnRenamed("doc_id", "query_id"))


def group_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups all documents whose fingerprints of four-word shingles differ in four bits at most."""
    return simhash.fingerprint_groups(_table(spark, data_dir, "documents")).withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def resample_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draws a twentieth of the documents of 20 words or more, by their likeness to the texts of ``benchmark``."""
    return resampling.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def audit_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the sources of each language differ from each other, and their ten most telling terms."""
    return divergence.source_divergence(_table(spark, data_dir, "documents"))
