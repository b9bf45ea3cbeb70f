"""The hand-worked reconciliation case: small invented registers.

All identifiers, names and references here are made up for the tests.
"""

from regmatch.spec import OWNER_TEXT, PROPERTY_TEXT, ROLL_TEXT


def _rows(spark, columns, rows, file="golden.xlsx"):
    schema = ", ".join(["src_file string", "src_row bigint", *(f"{c} string" for c in columns),
                        "loaded_at timestamp"])
    full = []
    for src_row, values in rows:
        cells = {c: None for c in columns}
        cells.update(values)
        full.append((file, src_row, *[cells[c] for c in columns], None))
    return spark.createDataFrame(full, schema)


def properties(spark):
    def p(parcel, unit, c1, c2):
        return {"id_parcela": parcel, "id_numcargo": unit, "id_ctrl_1": c1, "id_ctrl_2": c2}
    return _rows(spark, PROPERTY_TEXT, [
        (1, p("P1", "1", "A", "A")),
        (2, p("P1", "2", "B", "B")),
        (3, p("P2", "007", "C", "C")),
        (4, p("P3", "1", None, "D")),
        (5, p("P4", "12345", "E", "E")),
        (6, p(None, "1", "F", "F")),
    ])


def owners(spark):
    def o(parcel, unit, nif):
        return {"id_parcela": parcel, "id_numcargo": unit, "tit_nif": nif}
    return _rows(spark, OWNER_TEXT, [
        (1, o("P1", "1", "T1")),
        (2, o("P1", "1", "T2")),
        (3, o("P1", "2", "T3")),
        (4, o("P3", "1", "T4")),
        (5, o("P5", "1", "T5")),
        (6, o(None, "1", "T6")),
        (7, o(None, "2", "T7")),
    ])


def roll(spark):
    def r(ref, nif):
        return {"Ref_Catastral_Fin": ref, "NIF_SP_OT": nif}
    return _rows(spark, ROLL_TEXT, [
        (1, r("P10001AA", "L1")),
        (2, r("P10001AA", "L2")),
        (3, r("P412345EE", "L3")),
        (4, r("P90001ZZ", "L4")),
        (5, r(None, "L5")),
    ])
