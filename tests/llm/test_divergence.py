"""What sets sources apart, against a plain version."""

import random
from collections import Counter

import pandas as pd
from pyspark.sql import functions as F

from regmatch.llm import divergence
from tests.llm import plain
from tests.llm.corpus import table


def rows(n=300, seed=3):
    """Made-up texts whose words lean towards some sources; some languages have few documents or no words."""
    rng = random.Random(seed)
    words = [f"{a}{b}" for a in "abcdéÉZ" for b in "xyzñ"]
    found = [(None, "en", "s0"), ("", "en", "none"), ("only 12 here", "fr", None), ("12 - 3", None, "s1"), (None, None, None), ("12", None, "s2")]
    for i in range(n):
        source = rng.choice("0012345")
        found.append((" ".join(rng.choice(words[int(source):] if rng.random() < .7 else words) for _ in range(rng.randint(0, 30))),
                      rng.choice(["en", "de", None]), f"s{source}"))
    return found


def test_audit_is_that_of_the_plain_version(spark):
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows()], "text string, lang string, source string, n int, term string").repartition(5)
    got = Counter(map(tuple, divergence.source_divergence(docs).collect()))
    assert got == Counter(plain.divergence(rows()))
    assert {part for _, _, part, *_ in got} == {"pair", "term"}


def test_what_is_dropped_is_never_among_the_first():
    rng = random.Random(1)
    for k in (1, 3, 10):
        found = pd.DataFrame([(rng.randint(1, 12), rng.randint(1, 12), f"t{i:03}") for i in range(300)], columns=["n", "lang_n", "term"])
        kept = set(divergence.undominated(found, k)["term"])
        dominated = lambda a: sum(b.n >= a.n and b.lang_n <= a.lang_n and b.term < a.term for b in found.itertuples())
        assert kept == {row.term for row in found.itertuples() if dominated(row) < k}


def test_kept_terms_are_not_gone_through_for_every_batch(monkeypatch):
    rng, calls, undominated = random.Random(2), [], divergence.undominated
    batches = [pd.DataFrame([("en", rng.choice(["a", "b"]), f"t{i}-{j}", rng.randint(1, 99), rng.randint(1, 99)) for i in range(20)],
                            columns=["lang", "source", "term", "n", "lang_n"]) for j in range(50)]
    monkeypatch.setattr(divergence, "undominated", lambda rows, k: calls.append(len(rows)) or undominated(rows, k))
    monkeypatch.setattr(divergence, "GATHERED", 300)
    got = pd.concat(divergence.undominated_of_sources(iter(batches), 3))
    assert 2 < len(calls) <= 10
    assert set(got["term"]) == {term for _, found in pd.concat(batches).groupby("source") for term in undominated(found, 3)["term"]}


def test_shares_stay_exact_for_large_counts(spark):
    n, total, terms = 123_456_789_012_345, 987_654_321_098_765, 54_321
    got = spark.range(1).select(divergence.share(F.lit(n), F.lit(total), F.lit(terms))).first()[0]
    assert got == 1 + 1_000_000_000 * (n + 2) // (total + 2 * terms)


def test_no_documents(spark):
    assert divergence.source_divergence(table(spark).where(F.lit(False))).collect() == []
