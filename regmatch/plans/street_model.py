"""A trained match probability for street spellings.

``plans.streets`` ranks master streets by a plain edit-distance score.  This
job learns instead how likely a register spelling is to denote a master
street, from the register itself: rows that carry a street code naming a
master street are labelled examples of spelling -> street.  Each spelling
is compared with every master street of its municipality (the master is a
fixed-size table, broadcast after a size check, so the fan-out per spelling
is bounded by the master, never by the data), a few similarity features are
computed in the JVM, and a logistic regression (Spark ML, trained on the
executors) turns them into a probability.  The best street per spelling is
accepted at 0.97 and flagged for review from 0.90.

Spellings are split into training and held-out parts by a hash of the
spelling, so the same spelling never lands in both and a rerun splits
alike; held-out accuracy measures the model on spellings it never saw.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regmatch.functions.address import street_key
from regmatch.functions.numbers import int_value
from regmatch.functions.similarity import name_similarity
from regmatch.functions.text import clean_name
from regmatch.operators.broadcast import bounded_broadcast
from regmatch.operators.partitioning import spread_for_fanout
from regmatch.plans.extracts import cleaned
from regmatch.spec import AUTO_THRESHOLD, REVIEW_THRESHOLD

SPELLING = ("dom_codmun", "dom_nomvia")
FEATURES = ("name_similarity", "key_similarity", "body_similarity", "same_type", "token_overlap",
            "same_sound", "length_ratio")
HOLDOUT_BUCKETS = 5


def _type_and_body(key: Column) -> tuple[Column, Column]:
    return F.regexp_extract(key, r"^(\S+)", 1), F.regexp_extract(key, r"^\S+\s*(.*)$", 1)


def _sides(df: DataFrame, name: str, prefix: str) -> DataFrame:
    key = street_key(F.col(name))
    kind, body = _type_and_body(key)
    return df.select("*", clean_name(F.col(name)).alias(f"{prefix}_clean"), key.alias(f"{prefix}_key"),
                     kind.alias(f"{prefix}_type"), body.alias(f"{prefix}_body"))


def master_streets(callejero: DataFrame) -> DataFrame:
    """Distinct master streets with their comparable forms; broadcast after a size check."""
    m = callejero.dropDuplicates(["cod_mun", "cod_via"]).select("cod_mun", "cod_via", "nom_via")
    return bounded_broadcast(_sides(m, "nom_via", "m"))


def register_spellings(props_raw: DataFrame, callejero: DataFrame) -> DataFrame:
    """Distinct (municipality, spelling) of the register with its label and split.

    ``label_cod_via`` is the master street the register's own street code
    names most often for that spelling (NULL when no row carries a code of
    a master street); ``holdout`` marks the held-out spellings.
    """
    p = cleaned(props_raw).where(F.col("dom_codmun").isNotNull() & F.col("dom_nomvia").isNotNull())
    p = p.select(*SPELLING, int_value("dom_codmun").alias("cod_mun"), int_value("dom_codvia").alias("cod_via"))
    codes = bounded_broadcast(callejero.select("cod_mun", "cod_via").distinct())
    per = p.join(codes.withColumn("__known", F.lit(True)), ["cod_mun", "cod_via"], "left").groupBy(
        *SPELLING, "cod_mun", F.when(F.col("__known"), F.col("cod_via")).alias("cod_via")).agg(
        F.count(F.lit(1)).alias("__n"))
    label = F.when(F.col("cod_via").isNotNull(), F.struct((-F.col("__n")).alias("a"), F.col("cod_via").alias("b")))
    out = per.groupBy(*SPELLING, "cod_mun").agg(F.min_by("cod_via", label).alias("label_cod_via"))
    bucket = F.pmod(F.xxhash64(*SPELLING), F.lit(HOLDOUT_BUCKETS))
    return out.withColumn("holdout", bucket == 0)


def candidate_features(spellings: DataFrame, master: DataFrame) -> DataFrame:
    """Every master street of the spelling's municipality, with the similarity features."""
    s = _sides(spread_for_fanout(spellings, *SPELLING), "dom_nomvia", "s")
    c = s.join(master.withColumnRenamed("cod_mun", "__mun"), F.col("cod_mun") == F.col("__mun"), "inner")
    s_tokens, m_tokens = F.split(F.col("s_key"), " "), F.split(F.col("m_key"), " ")
    s_len, m_len = F.length("s_clean"), F.length("m_clean")
    features = {
        "name_similarity": name_similarity(F.col("s_clean"), F.col("m_clean")),
        "key_similarity": name_similarity(F.col("s_key"), F.col("m_key")),
        "body_similarity": name_similarity(F.col("s_body"), F.col("m_body")),
        "same_type": (F.col("s_type") == F.col("m_type")).cast("double"),
        "token_overlap": (F.size(F.array_intersect(s_tokens, m_tokens)).cast("double")
                          / F.size(F.array_union(s_tokens, m_tokens)).cast("double")),
        "same_sound": (F.soundex("s_body") == F.soundex("m_body")).cast("double"),
        "length_ratio": F.least(s_len, m_len).cast("double") / F.greatest(s_len, m_len, F.lit(1)).cast("double"),
    }
    label = (F.col("cod_via") == F.col("label_cod_via")).cast("double")
    return c.select(*SPELLING, "cod_mun", "label_cod_via", "holdout", "cod_via", "nom_via",
                    *[v.alias(k) for k, v in features.items()], label.alias("label"))


def _assembled(candidates: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(candidates)


def train(candidates: DataFrame, max_iter: int = 100, reg_param: float = 1e-4) -> LogisticRegressionModel:
    """Fit the match model on the labelled, non-held-out candidates."""
    rows = candidates.where(F.col("label_cod_via").isNotNull() & ~F.col("holdout"))
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg_param)
    return lr.fit(_assembled(rows))


def _status(p: Column) -> Column:
    return F.when(p >= AUTO_THRESHOLD, "auto").when(p >= REVIEW_THRESHOLD, "review").otherwise("unmatched")


def best_matches(model: LogisticRegressionModel, candidates: DataFrame) -> DataFrame:
    """The most probable master street per spelling, with its probability and status.

    Ties go to the lower street code.  ``cod_via`` and ``nom_via`` are NULL
    when the best street is below the review threshold.
    """
    scored = model.transform(_assembled(candidates)).withColumn(
        "probability_match", vector_to_array("probability")[1])
    order = F.struct(F.col("probability_match").alias("p"), (-F.col("cod_via")).alias("v"))
    best = scored.groupBy(*SPELLING, "label_cod_via", "holdout").agg(
        F.max_by(F.struct("cod_via", "nom_via", "probability_match"), order).alias("b"))
    p = F.col("b.probability_match")
    keep = p >= REVIEW_THRESHOLD
    return best.select(*SPELLING, F.when(keep, F.col("b.cod_via")).alias("cod_via"),
                       F.when(keep, F.col("b.nom_via")).alias("nom_via"), p.alias("probability"),
                       _status(p).alias("status"), F.col("b.cod_via").alias("best_cod_via"),
                       "label_cod_via", "holdout")


@dataclass
class StreetModel:
    """A trained model and its matches over the register's spellings."""

    model: LogisticRegressionModel
    matches: DataFrame


def fit_and_match(spark: SparkSession, props_raw: DataFrame, callejero: DataFrame, work: str) -> StreetModel:
    """Build the candidate table once under ``work``, train on it, score every spelling.

    The candidate table is written and read back: training passes over it
    many times, and the written table cuts the lineage so a lost executor
    recomputes nothing upstream.  The model is saved beside it.
    """
    spellings = register_spellings(props_raw, callejero)
    master = master_streets(callejero)
    candidates = candidate_features(spellings, master)
    candidates.write.mode("errorifexists").parquet(f"{work}/candidates")
    stored = spark.read.parquet(f"{work}/candidates")
    model = train(stored)
    model.write().save(f"{work}/model")
    return StreetModel(model, best_matches(model, stored).unionByName(_without_master(spellings, master)))


def _without_master(spellings: DataFrame, master: DataFrame) -> DataFrame:
    """Spellings whose municipality the master lacks: unmatched, with no probability."""
    muns = master.select(F.col("cod_mun").alias("__mun")).distinct()
    rest = spellings.join(muns, F.col("cod_mun") == F.col("__mun"), "left_anti")
    none_long, none_double = F.lit(None).cast("long"), F.lit(None).cast("double")
    return rest.select(*SPELLING, none_long.alias("cod_via"), F.lit(None).cast("string").alias("nom_via"),
                       none_double.alias("probability"), F.lit("unmatched").alias("status"),
                       none_long.alias("best_cod_via"), "label_cod_via", "holdout")


def holdout_accuracy(matches: DataFrame) -> DataFrame:
    """Share of held-out labelled spellings whose best street is the labelled one."""
    h = matches.where(F.col("holdout") & F.col("label_cod_via").isNotNull())
    return h.agg(F.count(F.lit(1)).alias("n_holdout"),
                 F.avg((F.col("best_cod_via") == F.col("label_cod_via")).cast("double")).alias("accuracy"),
                 F.avg(F.when(F.col("status") == "auto",
                              (F.col("cod_via") == F.col("label_cod_via")).cast("double"))).alias("auto_precision"),
                 F.avg((F.col("status") == "auto").cast("double")).alias("auto_share"))
