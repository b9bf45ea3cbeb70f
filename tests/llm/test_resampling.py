"""Drawing documents by their likeness to a target, against a plain version."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from regmatch.llm import resampling
from tests.llm import plain
from tests.llm.corpus import documents, table


def target(spark, texts):
    return spark.createDataFrame([(text,) for text in texts], "text string")


def test_draws_as_the_plain_version(spark):
    rows = documents(400)
    texts = [row[1] for row in rows[60:70]] + [None, ""]
    got = Counter(map(tuple, resampling.resample(table(spark, rows), target(spark, texts)).collect()))
    assert got == Counter(plain.resampled([row[:2] for row in rows], texts))
    assert sum(1 for row in got if row[4]) > 5


def test_long_texts_are_split_in_pieces(monkeypatch):
    text = "Ab c3 é  ÀÉ-x 日本 of_the w" * 40 + " end"
    n_words, buckets = plain.features(text)
    for size in (1, 7, 50, 1 << 20):
        monkeypatch.setattr(resampling, "PIECE", size)
        got = resampling.Featurizer()(text.encode())
        assert (got[0], Counter(got[1].tolist())) == (n_words, Counter(buckets))


def test_odd_rows(spark):
    prose = " ".join(f"w{i}" for i in range(30))
    rows = [(None, prose), (None, None), (3, ""), (3, prose), ((1 << 60) + 1, "- -"), ((1 << 60) + 3, prose)]
    docs = spark.createDataFrame([(i, text, 1, 2) for i, text in rows], "doc_id long, text string, weight int, rank int")
    got = resampling.resample(docs, target(spark, [prose]), percent=100).collect()
    assert Counter(r.doc_id for r in got) == Counter(i for i, _ in rows)
    assert sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3]
    assert all(r.weight == 0 and r["rank"] is None for r in got if r.n_features == 0)


def test_empty_tables(spark):
    assert resampling.resample(table(spark).where(F.lit(False)), target(spark, ["a"])).collect() == []
    assert len(resampling.resample(table(spark), target(spark, [])).collect()) == len(documents())


def test_gain_tells_which_side_fills_a_bucket():
    of_all, of_target = np.zeros(resampling.BUCKETS, np.int64), np.zeros(resampling.BUCKETS, np.int64)
    of_all[:2], of_target[1:3] = 1000, 1000
    gain = resampling.gains(of_all, of_target)
    assert gain[0] < gain[1] == gain[3] == 0 < gain[2]
