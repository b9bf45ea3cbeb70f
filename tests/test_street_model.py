"""The trained street-match model: held-out accuracy and whole results."""

import os

import pytest
from pyspark.sql import functions as F

from regmatch.functions.text import null_tokens
from regmatch.plans import street_model
from regmatch.sources.workspace import job_dir


@pytest.fixture(scope="module")
def fitted(spark, sf001):
    props = spark.read.parquet(os.path.join(sf001, "bien_inmueble.parquet"))
    streets = spark.read.parquet(os.path.join(sf001, "callejero.parquet"))
    return props, street_model.fit_and_match(spark, props, streets, job_dir(spark, "street_model_test"))


def test_held_out_accuracy(fitted):
    _, res = fitted
    acc = street_model.holdout_accuracy(res.matches).first()
    assert acc.n_holdout >= 100
    assert acc.accuracy >= 0.95
    assert acc.auto_precision >= 0.97


def test_every_spelling_once(fitted):
    props, res = fitted
    spellings = props.select(null_tokens("dom_codmun").alias("dom_codmun"),
                             null_tokens("dom_nomvia").alias("dom_nomvia")).dropna().distinct()
    m = res.matches
    assert m.count() == m.select("dom_codmun", "dom_nomvia").distinct().count()
    assert m.select("dom_codmun", "dom_nomvia").subtract(spellings).count() == 0
    assert spellings.subtract(m.select("dom_codmun", "dom_nomvia")).count() == 0
    bad = m.where((F.col("status") != "unmatched") & (F.col("probability") < 0.90))
    assert bad.count() == 0


def test_probability_orders_candidates(spark):
    # Made-up master streets and spellings: an exact spelling must outscore a one-letter typo.
    master = spark.createDataFrame([(1, 10, "RUA DO MAR", "RU"), (1, 11, "RUA DO SOL", "RU"),
                                    (1, 12, "PRAZA MAIOR", "PZ")], "cod_mun long, cod_via long, nom_via string, sigla string")
    spellings = spark.createDataFrame([("1", "R/ DO MAR", 1, 10, False), ("1", "RUA DO SOL", 1, 11, False),
                                       ("1", "PRAZA MAOIR", 1, 12, False), ("1", "RÚA DO MAR", 1, 10, False)],
                                      "dom_codmun string, dom_nomvia string, cod_mun long, label_cod_via long, holdout boolean")
    cands = street_model.candidate_features(spellings, street_model.master_streets(master))
    model = street_model.train(cands, max_iter=50)
    best = {r.dom_nomvia: r.best_cod_via for r in street_model.best_matches(model, cands).collect()}
    assert best == {"R/ DO MAR": 10, "RUA DO SOL": 11, "PRAZA MAOIR": 12, "RÚA DO MAR": 10}
