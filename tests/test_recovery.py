"""The billing gap after repairing the roll's broken references."""

import os

from pyspark.sql import functions as F

from regmatch.plans import billing, recovery
from regmatch.spec import PROPERTY_TEXT, ROLL_TEXT

from tests import golden


def _unit(parcel, unit, c1, c2, street, number, floor, door, postcode):
    return {"id_parcela": parcel, "id_numcargo": unit, "id_ctrl_1": c1, "id_ctrl_2": c2, "dom_nomvia": street,
            "dom_num_1": number, "dom_planta": floor, "dom_puerta": door, "dom_codpostal": postcode,
            "dom_codmun": "1"}


def _entry(ref, street, number, floor, door, postcode):
    return {"Ref_Catastral_Fin": ref, "NOMBRE_CALL_OT": street, "NUMERO_OT": number, "PLANTA_OT": floor,
            "PUERTA_OT": door, "CP_SP_OT": postcode}


def test_hand_worked_recovery(spark):
    # Made-up units and fee entries: billed exactly, billed in lower case, billed by address only, unbilled.
    props = golden._rows(spark, PROPERTY_TEXT, [
        (1, _unit("P1", "1", "A", "A", "RUA A", "1", "1", "A", "15001")),
        (2, _unit("P2", "1", "B", "B", "RUA A", "1", "1", "B", "15001")),
        (3, _unit("P3", "1", "C", "C", "RUA B", "2", "BJ", "A", "15001")),
        (4, _unit("P4", "1", "D", "D", "RUA C", "3", "1", "A", "15002")),
        (5, _unit(None, "1", "E", "E", "RUA D", "4", "1", "A", "15002")),
    ])
    roll = golden._rows(spark, ROLL_TEXT, [
        (1, _entry("P10001AA", "RUA A", "1", "1", "A", "15001")),
        (2, _entry(" p20001bb", "RUA X", "9", "9", "Z", "15009")),
        (3, _entry(None, "R/ B", "2", "bj", "A", "15001")),
    ])
    out = {r.src_row: (r.id_fullref, r.recovered_by)
           for r in recovery.unbilled_after_recovery(props, roll).collect()}
    assert out == {2: ("P20001BB", "case_or_spaces"), 3: ("P30001CC", "address"), 4: ("P40001DD", None),
                   5: (None, None)}
    summary = [tuple(r) for r in recovery.billing_recovery_by_municipality(props, roll).collect()]
    assert summary == [("1", 5, 4, 1, 1, 2)]


def test_recovery_partitions_the_gap(spark, sf001):
    props = spark.read.parquet(os.path.join(sf001, "bien_inmueble.parquet"))
    roll = spark.read.parquet(os.path.join(sf001, "padron_lixo.parquet"))
    out = recovery.unbilled_after_recovery(props, roll)
    gap = billing.billed_properties(props, roll).where(~F.col("billed")).select("src_file", "src_row")
    assert out.select("src_file", "src_row").exceptAll(gap).count() == 0
    assert gap.exceptAll(out.select("src_file", "src_row")).count() == 0
    case_refs = billing.recoverable_roll_matches(roll, props).select(F.col("matched_ref").alias("id_fullref"))
    by_case = out.where(F.col("recovered_by") == "case_or_spaces").select("id_fullref").distinct()
    assert by_case.subtract(case_refs).count() == 0
    assert out.where(F.col("recovered_by").isNotNull()).count() > 0
    totals = recovery.billing_recovery_by_municipality(props, roll).agg(
        F.sum("n_units"), F.sum("n_unbilled_exact"), F.sum("n_recovered_case"), F.sum("n_recovered_address"),
        F.sum("n_still_unbilled")).first()
    assert totals[0] == billing.billed_properties(props, roll).count()
    assert totals[1] == out.count() == totals[2] + totals[3] + totals[4]
