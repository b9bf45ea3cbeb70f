"""The steps of the corpus pipeline on small made-up documents."""

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from tests.llm.corpus import table


def rows(*found):
    """Documents from an id and a text each, all of one source and without a language."""
    return [(i, text, None, "s", len(text or ""), "s", "l", 1) for i, text in found]


def test_documents_without_any_language_label_stay(spark):
    docs = table(spark, rows((1, "A clean text"), (2, None), (3, "12 !"), (4, ""), (5, "日本語")))
    kept = corpus_pipeline.keep_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 5]


def test_one_copy_stays_whatever_the_ids(spark):
    text = [" ".join(f"{word}{i}" for i in range(30)) for word in ("one", "two", "three", "four", "five")]
    docs = table(spark, rows(*[(5, text[0])] * 3, *[(None, text[1])] * 3, (None, text[2]), (8, text[2]), (7, text[2] + " more"), (9, text[3]), (9, text[4])))
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter(
        [(5, text[0]), (None, text[1]), (7, text[2] + " more"), (9, text[3]), (9, text[4])])


def test_mix_meets_its_target_whatever_the_ids(spark):
    docs = table(spark, rows(*[(None if i % 2 else 1, f"t{i}" + " word" * (i % 7)) for i in range(80)]))
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    taken = Counter(r.text for r in mixed.collect())
    assert max(taken.values()) <= 2
    words = sum(len(r.text.split()) for r in docs.collect())
    assert abs(sum(len(text.split()) * n for text, n in taken.items()) - 1.5 * words) <= 1


def test_foreign_texts_and_noise_go_but_short_and_mixed_ones_stay(spark):
    # made-up languages of different syllables
    speak = lambda syllables, seed, n=60: " ".join("".join(Random(seed * 1000 + i).choices(syllables, k=3)) for i in range(n))
    first, second, third = ["ka", "to", "mi", "ru"], ["sch", "ein", "ung", "ber"], ["xq", "zw", "vj", "qp"]
    known = [(i, speak((first, second)[i % 2], i), ("aa", "bb")[i % 2], "s", 1, "s", "l", 1) for i in range(100)]
    asked = [(200, speak(first, 201, 2)), (201, speak(first, 202) + " " + speak(second, 203)), (202, speak(third, 204)), (203, "\u00bd \u00b2"), (204, "ok")]
    kept = corpus_pipeline.keep_languages(spark, table(spark, known + rows(*asked)), "")
    assert sorted(r.doc_id for r in kept.where("doc_id >= 200").collect()) == [200, 201, 204]
    assert kept.where("doc_id < 200").count() == 100


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[:-1])
def test_every_column_comes_through(spark, name, stage):
    own = {"score": "0.5", "shares": "'a'", "lang_pred": "'b'", "copies": "7", "n_lines": "8", "n_dropped": "9", "found": "'c'", "shard": "3", "part": "4"}
    docs = table(spark).selectExpr("*", *(f"{value} as {column}" for column, value in own.items()))
    kept = stage(spark, docs, "")
    assert kept.schema.names == docs.schema.names
    assert kept.selectExpr(*own).distinct().collect() == docs.selectExpr(*own).distinct().collect()
