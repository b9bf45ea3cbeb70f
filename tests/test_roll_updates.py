"""Repairing the roll, proposing updates, billing periods and letters."""

import datetime as dt
import random
from collections import Counter
from itertools import groupby

import duckdb
import pytest

from regmatch import jobs
from regmatch.plans import periods
from regmatch.plans.prepare import prepare_properties, prepare_roll
from regmatch.spec import  ROLL_TEXT

from tests.conftest import TABLES, rows_of

DAY = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def extract(spark, text_columns, rows):
    """Made-up extract rows from dictionaries; each row is a file and a day of its own unless it says otherwise."""
    schema = "src_file string, src_row long, loaded_at timestamp, " + ", ".join(f"{c} string" for c in text_columns)
    return spark.createDataFrame([(row.get("src_file", "f"), i, row.get("at", DAY + dt.timedelta(days=i)), *[row.get(c) for c in text_columns])
                                  for i, row in enumerate(rows)], schema)


def unit(n, **more):
    return {"id_parcela": "P", "id_numcargo": n, "id_ctrl_1": "A", "id_ctrl_2": "B", **more}


@pytest.fixture(scope="module")
def repaired(spark, sf0001, tmp_path_factory):
    """The repaired roll of the smallest tables, and a database with it and the tables."""
    rows = jobs.repaired_roll(spark, sf0001)
    path = str(tmp_path_factory.mktemp("repaired") / "roll")
    rows.write.parquet(path)
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{sf0001}/{t}.parquet'")
    con.sql(f"CREATE VIEW repaired_roll AS SELECT * FROM '{path}/*.parquet'")
    return rows, con


def test_repaired_roll_keeps_every_entry_and_names_registered_units(spark, sf0001, repaired):
    rows, _ = repaired
    roll = prepare_roll(spark.read.parquet(f"{sf0001}/padron_lixo.parquet"))
    props = prepare_properties(spark.read.parquet(f"{sf0001}/bien_inmueble.parquet"))
    columns = ["src_file", "src_row", "id_fullref", "nif", "nombre_apell", "analisis"]
    assert rows_of(rows.select(*columns)) == rows_of(roll.select(*columns))
    refs = {r[0] for r in props.select("id_fullref").collect()}
    for r in rows.collect():
        assert r.repaired_ref is None or r.repaired_ref in refs
        assert (r.repair == "exact") == (r.id_fullref in refs and r.id_fullref is not None)
        assert r.repair != "exact" or r.repaired_ref == r.id_fullref
        assert (r.repair == "none") == (r.repaired_ref is None)
    by_spelling = {(r.src_file, r.src_row): r.matched_ref for r in jobs.recoverable_roll_matches(spark, sf0001).collect()}
    by_address = {(r.src_file, r.src_row): r.matched_ref for r in jobs.address_based_roll_match(spark, sf0001).collect()}
    for r in rows.where("repair <> 'exact'").collect():
        at = (r.src_file, r.src_row)
        assert r.repaired_ref == (by_spelling.get(at) or by_address.get(at))


def reads(df):
    """How many times a query reads a table."""
    return df._jdf.queryExecution().optimizedPlan().collectLeaves().size()


def runs(entries):
    """Billing periods of one reference's ordered (time, payer, cancelled) entries, by hand."""
    found, at = [], 0
    for (payer, cancelled), run in groupby(entries, key=lambda e: (e[1], e[2])):
        run = list(run)
        at += len(run)
        if not cancelled:
            found.append((len(found) + 1, payer, run[0][0], entries[at][0] if at < len(entries) else None, len(run)))
    return found


@pytest.mark.parametrize("largest", [1, 4, 1 << 20])
def test_periods_of_sliced_and_whole_references(spark, largest):
    rng = random.Random(largest)
    rows = [{"Ref_Catastral_Fin": rng.choice("RRRRST"), "NIF_SP_OT": rng.choice(["a", " A", "b", None]), "Tipo_Oper_OT": rng.choice(["ALTA", "x", None, "baja "]),
             "src_file": f"f{i % 3}", "at": DAY + dt.timedelta(days=i // 4)} for i in range(150)]
    got = periods.roll_billing_periods(extract(spark, ROLL_TEXT, rows), largest).collect()
    want = []
    for ref in "RST":
        mine = sorted((row["at"], row["src_file"], i, row) for i, row in enumerate(rows) if row["Ref_Catastral_Fin"] == ref)
        entries = [(at, None if row["NIF_SP_OT"] is None else row["NIF_SP_OT"].strip().upper(), (row["Tipo_Oper_OT"] or "").strip().upper() == "BAJA") for at, _, _, row in mine]
        # The payer of a cancellation doesn't matter: two in a row are one gap.
        want += [(ref, *run) for run in runs(entries)]
    plain = lambda t: t and t.replace(tzinfo=None)
    assert Counter((r[0], r[1], r[2], plain(r[3]), plain(r[4]), r[5]) for r in got) == Counter((r[0], r[1], r[2], plain(r[3]), plain(r[4]), r[5]) for r in want)


def test_references_billed_now_are_those_of_the_current_roll(spark, sf0001):
    now = jobs.roll_billing_periods(spark, sf0001).where("ends is null").select("Ref_Catastral_Fin")
    assert rows_of(now) == rows_of(jobs.roll_current_state(spark, sf0001).select("Ref_Catastral_Fin"))
