"""Cases written by hand for rules that the delivered tables rarely touch."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from regmatch.functions.text import trim_upper
from regmatch.operators.components import connected_components
from regmatch.operators.joins import anti_join
from regmatch.plans.billing import ROLL_REFERENCE
from regmatch.plans.quality import PARCEL_ID
from regmatch.spec import PROPERTY_TEXT, ROLL_TEXT
from regmatch.streaming import daily, ingest, matching


def test_a_line_break_is_no_part_of_a_reference(spark):
    df = spark.createDataFrame([("4710001ZZ0001H",), ("4710001ZZ0001H\n",)], "p string")
    assert [r[0] for r in df.select(F.col("p").rlike(PARCEL_ID)).collect()] == [True, False]
    refs = df.select(F.concat("p", F.lit("0001AB")).alias("r"), F.concat(F.rtrim(F.regexp_replace("p", "\n", "")), F.lit("0001AB\n")).alias("s"))
    assert [tuple(r) for r in refs.select(F.col("r").rlike(ROLL_REFERENCE), F.col("s").rlike(ROLL_REFERENCE)).collect()][0] == (True, False)


def test_identifiers_lose_all_outer_white_space(spark):
    assert spark.createDataFrame([("\t ab1 \r\n",)], "v string").select(trim_upper("v")).first()[0] == "AB1"


def test_rows_without_a_key_are_spread(spark):
    rows = spark.range(4000).select(F.when(F.col("id") % 4 == 0, F.col("id").cast("string")).alias("k"), "id")
    keys = spark.createDataFrame([("0",), ("8",), (None,)], "k string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        left = anti_join(rows, keys, "k")
        sizes = [r["count"] for r in left.groupBy(F.spark_partition_id()).count().collect()]
        assert left.count() == 3998 and left.columns == rows.columns
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert len(sizes) == 8 and max(sizes) < 2 * 4000 / 8


def test_long_chains_are_one_component(spark, tmp_path):
    links = spark.range(300).selectExpr("explode(array(id, id + 1)) as node", "id as link")
    found = connected_components(spark, links.select("node").distinct(), links, str(tmp_path / "rounds"))
    assert found.where("label != 0").count() == 0 and found.count() == 301


def test_links_may_repeat_and_lead_nowhere(spark, tmp_path):
    links = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (2, "c"), (3, "c"), (3, "c")], "node long, link string")
    found = connected_components(spark, links.select("node").distinct(), links, str(tmp_path / "rounds"))
    assert {tuple(r) for r in found.collect()} == {(1, 1), (2, 2), (3, 2)}


@pytest.mark.parametrize("files", [1, 3])
def test_streams_read_tables_stored_as_folders(spark, tmp_path, files):
    row = dict.fromkeys(PROPERTY_TEXT, "x")
    stamp = datetime(2025, 3, 1)
    schema = ingest.PROPERTY_SCHEMA
    rows = [[{"src_file": f"f{i}", "src_row": 2, "loaded_at": stamp}.get(c, row.get(c)) for c in schema.fieldNames()] for i in range(6)]
    table = str(tmp_path / "bien_inmueble.parquet")
    spark.createDataFrame(rows, schema).repartition(files).write.parquet(table)
    ingest.run_ingest(spark, table, str(tmp_path / "work"))
    assert ingest.read_landing(spark, str(tmp_path / "work")).count() == 6


def test_a_stream_without_matches_gives_an_empty_table(spark, tmp_path):
    schema = ingest.extract_schema(ROLL_TEXT)
    row = [{"src_file": "f", "src_row": 2, "loaded_at": datetime(2025, 3, 1)}.get(c, "x") for c in schema.fieldNames()]
    table = str(tmp_path / "padron_lixo.parquet")
    spark.createDataFrame([row], schema).write.parquet(table)
    register = spark.createDataFrame([("other",)], "id_fullref string")
    stream = ingest.file_stream(spark, table, matching.ROLL_SCHEMA)
    assert matching.run_matching(spark, stream, register, str(tmp_path / "match")).count() == 0
    stream = ingest.file_stream(spark, table, matching.ROLL_SCHEMA)
    assert [r.n_entries for r in daily.run_daily(spark, stream, str(tmp_path / "daily")).collect()] == [1]


def test_file_names_match_whole(spark):
    from regmatch.plans.quality import select_files
    # Made-up paths; the second name ends in a line break, the third lies one folder deeper.
    paths = ["x/lotes/a1.xlsx", "x/lotes/a1.xlsx\n", "lotes/x/a1.xlsx", "a1.xlsx", "/lotes/a12.xlsx"]
    df = spark.createDataFrame([(p,) for p in paths], "src_file string")
    assert [r[0] for r in select_files(df, "lotes", "a?.xlsx").collect()] == paths[:1]


def test_house_numbers_compare_without_outer_white_space(spark):
    from regmatch.functions.text import trimmed
    got = spark.createDataFrame([("\t12\n",), (" 1 2 ",)], "c string").select(trimmed("c")).collect()
    assert [r[0] for r in got] == ["12", "1 2"]
