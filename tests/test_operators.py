import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from regmatch.operators import (
    anti_join,
    first_groups,
    member_number,
    positional_join,
    select_rename,
    semi_join,
    sort_rows,
)
from regmatch.operators import joins
from regmatch.operators.columns import MissingColumnsError


def _numbering_input(seed=7, n=3000):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # One hot group holds about a third of the rows; some keys are NULL.
        key = "HOT" if rnd.random() < 0.33 else (None if rnd.random() < 0.05 else f"K{rnd.randint(0, 200)}")
        rows.append((key, f"f{rnd.randint(0, 30):03d}", rnd.randint(1, 10_000)))
    rows = list({(k, f, r): None for k, f, r in rows})  # a (file, row) appears once per key
    seen = {}
    unique = []
    for k, f, r in rows:
        if (f, r) not in seen:
            seen[(f, r)] = k
            unique.append((k, f, r))
    copies = rnd.sample(unique, 300)  # repeated deliveries
    return unique, unique + copies


@pytest.mark.parametrize("largest", [1, 50, 1 << 20])
def test_member_number_matches_brute_force(spark, largest):
    unique, delivered = _numbering_input()
    df = spark.createDataFrame(delivered, "k string, src_file string, src_row bigint").repartition(7)
    got = {(r.src_file, r.src_row): r.miembro for r in
           member_number(df, "k", ["src_file", "src_row"], dedupe=True, largest=largest).collect()}
    assert len(got) == len(unique)
    groups = defaultdict(list)
    for k, f, r in unique:
        groups[k].append((f, r))
    for k, members in groups.items():
        for pos, fr in enumerate(sorted(members), start=1):
            assert got[fr] == (None if k is None else pos)


def test_member_number_does_not_depend_on_partitioning(spark):
    unique, _ = _numbering_input(seed=11, n=800)
    df = spark.createDataFrame(unique, "k string, src_file string, src_row bigint")
    a = Counter(tuple(r) for r in member_number(df.repartition(1), "k", ["src_file", "src_row"]).collect())
    b = Counter(tuple(r) for r in member_number(df.repartition(13, "src_row"), "k", ["src_file", "src_row"]).collect())
    assert a == b


def test_positional_join_nulls_pair_up(spark):
    left = spark.createDataFrame([(None, None, "a1"), (None, None, "a2"), ("P", 1, "a3")],
                                 "g string, m bigint, a string")
    right = spark.createDataFrame([(None, None, "b1"), (None, None, "b2"), (None, None, "b3"), ("P", 2, "b4")],
                                  "g string, m bigint, b string")
    rows = positional_join(left, right, ["g", "m"]).collect()
    nulls = [(r.a, r.b) for r in rows if r.g is None]
    assert Counter(nulls) == Counter((a, b) for a in ("a1", "a2") for b in ("b1", "b2", "b3"))
    keyed = sorted((r.g, r.m, r.a, r.b) for r in rows if r.g is not None)
    assert keyed == [("P", 1, "a3", None), ("P", 2, None, "b4")]


def test_positional_join_one_sided_nulls(spark):
    left = spark.createDataFrame([(None, None, "a1")], "g string, m bigint, a string")
    right = spark.createDataFrame([("P", 1, "b1")], "g string, m bigint, b string")
    rows = Counter((r.g, r.a, r.b) for r in positional_join(left, right, ["g", "m"]).collect())
    assert rows == Counter([(None, "a1", None), ("P", None, "b1")])
    rows2 = positional_join(right.withColumnRenamed("b", "a"), left.withColumnRenamed("a", "b"), ["g", "m"]).collect()
    assert len(rows2) == 2


def test_semi_and_anti_partition_input(spark):
    rnd = random.Random(3)
    facts = spark.createDataFrame([(i, rnd.choice(["x", "y", "z", None])) for i in range(200)], "i long, k string")
    keys = spark.createDataFrame([("x",), ("y",), (None,), ("x",)], "k string")
    s, a = semi_join(facts, keys, "k"), anti_join(facts, keys, "k")
    assert s.columns == a.columns == facts.columns
    assert s.count() + a.count() == 200
    assert {r.k for r in a.collect()} <= {"z", None}


def test_first_groups(spark):
    df = spark.createDataFrame([("b", 1), ("a", 2), ("c", 3), ("a", 4), (None, 5), ("d", 6)], "k string, v long")
    got = sorted(r.v for r in first_groups(df, "k", 3).collect())
    assert got == [1, 2, 3, 4]


def test_member_sorted_as_text(spark):
    df = spark.createDataFrame([("P", i) for i in range(1, 12)], "g string, miembro long")
    order = [r.miembro for r in sort_rows(df.withColumn("t", F.col("miembro").cast("string")), "g", "t").collect()]
    assert order == [1, 10, 11, 2, 3, 4, 5, 6, 7, 8, 9]


def test_select_rename_is_case_sensitive(spark):
    df = spark.createDataFrame([("x",)], "id_parcela string")
    with pytest.raises(MissingColumnsError, match="ID_PARCELA"):
        select_rename(df, [("ID_PARCELA", "p")])



def test_joins_move_only_columns_that_are_read(spark, tmp_path):
    spark.range(20).selectExpr("id AS src_row", "if(id % 3 = 0, null, string(id)) AS k", "repeat('x', 50) AS wide").write.parquet(str(tmp_path / "t"))
    rows = spark.read.parquet(str(tmp_path / "t"))
    keys = rows.select("k").limit(5)
    left = rows.select("k", F.col("src_row").alias("n"), F.col("src_row").alias("src_row_a"), F.col("wide").alias("a"))
    right = rows.select("k", F.col("src_row").alias("n"), F.col("src_row").alias("src_row_b"), F.col("wide").alias("b"))
    for df in (joins.anti_join(rows, keys, "k"), joins.look_up(rows, keys.selectExpr("k AS key", "1 AS one"), "k", "key"),
               joins.positional_join(left, right, ["k", "n"])):
        plan = df.groupBy("k").count()._jdf.queryExecution().executedPlan().toString()
        assert "wide#" not in plan
