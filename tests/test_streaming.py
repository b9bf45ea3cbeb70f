"""Streaming jobs: restarts, repeated and late deliveries give the final table once."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from regmatch import jobs
from regmatch.plans.prepare import prepare_properties
from regmatch.streaming import daily, ingest, matching, status

from tests.conftest import rows_of


def _deliver(df, folder, name):
    """Write one delivery (a parquet file set) into the watched folder."""
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def _split_by_file(raw, parts=3):
    files = sorted(r[0] for r in raw.select("src_file").distinct().collect())
    size = len(files) // parts + 1
    return [raw.where(F.col("src_file").isin(files[i:i + size])) for i in range(0, len(files), size)]


@pytest.fixture(scope="module")
def props_raw(spark, sf0001):
    return spark.read.parquet(f"{sf0001}/bien_inmueble.parquet").select(*ingest.PROPERTY_SCHEMA.fieldNames())


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).parquet(f"{folder}/*")


def test_ingest_survives_restart_and_redelivery(spark, props_raw, tmp_path):
    src, work = str(tmp_path / "src"), str(tmp_path / "work")
    batches = _split_by_file(props_raw)
    for run, batch in enumerate(batches):
        _deliver(batch, src, f"d{run}")
        # A late re-send of the first delivery arrives with the last one.
        if run == len(batches) - 1:
            _deliver(batches[0], src, "resend")
        # Each run is a fresh query on the same checkpoint: a stop and restart.
        ingest.ingest_stream(spark, _stream(spark, src, ingest.PROPERTY_SCHEMA), f"{work}/landing",
                             f"{work}/quarantine", f"{work}/checkpoint").awaitTermination()
    got = ingest.read_landing(spark, work)
    assert got.count() == props_raw.dropDuplicates(["src_file", "src_row"]).count()
    assert rows_of(got) == rows_of(props_raw.dropDuplicates(["src_file", "src_row"]))


def test_ingest_quarantines_rows_without_provenance(spark, props_raw, tmp_path):
    src, work = str(tmp_path / "src"), str(tmp_path / "work")
    bad = props_raw.limit(3).withColumn("src_row", F.lit(None).cast("long"))
    _deliver(props_raw.limit(20).unionByName(bad), src, "d0")
    ingest.ingest_stream(spark, _stream(spark, src, ingest.PROPERTY_SCHEMA), f"{work}/landing",
                         f"{work}/quarantine", f"{work}/checkpoint").awaitTermination()
    assert spark.read.parquet(f"{work}/quarantine").count() == 3
    assert ingest.read_landing(spark, work).where(F.col("src_row").isNull()).count() == 0


def test_matching_and_daily_counts_are_order_free(spark, sf0001, tmp_path):
    roll = spark.read.parquet(f"{sf0001}/padron_lixo.parquet").select(*matching.ROLL_SCHEMA.fieldNames())
    props = prepare_properties(spark.read.parquet(f"{sf0001}/bien_inmueble.parquet"))
    src = str(tmp_path / "src")
    batches = _split_by_file(roll, 4)
    # Deliver newest files first, then the rest, then a repeat.
    order = list(reversed(batches)) + [batches[1]]
    mwork, dwork = str(tmp_path / "m"), str(tmp_path / "d")
    for i, batch in enumerate(order):
        _deliver(batch, src, f"d{i}")
        matched = matching.run_matching(spark, _stream(spark, src, matching.ROLL_SCHEMA), props, mwork)
        counts = daily.run_daily(spark, _stream(spark, src, matching.ROLL_SCHEMA), dwork)
    whole_m = matching.billed_entries(roll.dropDuplicates(["src_file", "src_row"]),
                                      matching.register_keys(props))
    assert rows_of(matched) == rows_of(whole_m)
    whole_d = daily.daily_counts(daily.day_rows(roll.dropDuplicates(["src_file", "src_row"])))
    assert rows_of(counts) == rows_of(whole_d.select("day", "n_entries", "n_refs", "n_bajas"))
    assert sum(r.n_entries for r in counts.collect()) == roll.dropDuplicates(["src_file", "src_row"]).count()
    assert Counter(r.day for r in counts.collect()).most_common(1)[0][1] == 1


@pytest.mark.parametrize("as_file", [True, False])
def test_streams_read_a_single_file_and_a_folder(spark, props_raw, tmp_path, as_file):
    folder = tmp_path / "delivered"
    props_raw.limit(50).coalesce(1).write.parquet(str(folder))
    table = tmp_path / "table.parquet"
    if as_file:
        next(folder.glob("*.parquet")).rename(table)
    else:
        folder.rename(table)
    ingest.run_ingest(spark, str(table), str(tmp_path / "work"))
    assert ingest.read_landing(spark, str(tmp_path / "work")).count() == 50


@pytest.mark.parametrize("wrong", ["missing", "typed"])
def test_files_of_another_schema_never_land(spark, props_raw, tmp_path, wrong):
    table, work = str(tmp_path / "table.parquet"), str(tmp_path / "work")
    rows = props_raw.limit(5)
    (rows.drop("dom_nomvia") if wrong == "missing" else rows.withColumn("dom_nomvia", F.lit(7))).write.parquet(table)
    with pytest.raises(Exception, match="dom_nomvia"):
        ingest.run_ingest(spark, table, work)
    assert not (tmp_path / "work" / "landing").exists()


def test_billing_status_is_the_same_for_any_order_and_restarts(spark, sf0001, tmp_path):
    props = spark.read.parquet(f"{sf0001}/bien_inmueble.parquet").select(*ingest.PROPERTY_SCHEMA.fieldNames())
    roll = spark.read.parquet(f"{sf0001}/padron_lixo.parquet").select(*matching.ROLL_SCHEMA.fieldNames())
    bad = props.limit(2).withColumn("src_file", F.lit("made up")).withColumn("id_numcargo", F.lit("S/N"))
    deliveries = [("p", b) for b in _split_by_file(props, 2)] + [("r", b) for b in _split_by_file(roll, 2)]
    found = []
    for run, order in enumerate([(0, 1, 2, 3), (3, 1, 0, 2, 3, 0)]):
        folders = {side: str(tmp_path / f"{side}{run}") for side in "pr"}
        work = str(tmp_path / f"work{run}")
        bad.limit(1).write.parquet(f"{folders['p']}/bad")
        roll.limit(0).write.parquet(f"{folders['r']}/none")
        for i, at in enumerate(order):
            side, rows = deliveries[at]
            _deliver(rows, folders[side], f"d{i}")
            # Each run is a fresh query that goes on from the same progress.
            got = status.run_status(spark, _stream(spark, folders["p"], ingest.PROPERTY_SCHEMA), _stream(spark, folders["r"], matching.ROLL_SCHEMA), work)
        found.append(rows_of(got))
        assert spark.read.parquet(f"{work}/quarantine").count() == 1
    assert found[0] == found[1] == rows_of(jobs.billing_status_stream(spark, sf0001))
    assert {r[3] for r in found[0]} == {"billed", "unbilled", "unknown"}
