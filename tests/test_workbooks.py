"""Workbooks as other programs write them, and the reconciliation from folders of workbooks."""

import io
import zipfile

import pytest
from pyspark.sql import functions as F

from regmatch import jobs
from regmatch.spec import OWNER_MAP, PROPERTY_MAP, ROLL_MAP

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook(sheet: str, strings: str = "", styles: str = "") -> bytes:
    """A made-up workbook whose first sheet is stored as the second part."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook {NS} xmlns:r="{REL}"><sheets><sheet name="b" sheetId="2" r:id="r9"/>'
                                       '<sheet name="notes" sheetId="1" r:id="r1"/></sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                    '<Relationship Id="r1" Type="t" Target="worksheets/sheet1.xml"/><Relationship Id="r9" Type="t" Target="/xl/worksheets/sheet2.xml"/></Relationships>')
        zf.writestr("xl/worksheets/sheet1.xml", f"<worksheet {NS}><sheetData/></worksheet>")
        zf.writestr("xl/worksheets/sheet2.xml", f"<worksheet {NS}><sheetData>{sheet}</sheetData></worksheet>")
        zf.writestr("xl/sharedStrings.xml", f"<sst {NS}>{strings}</sst>")
        zf.writestr("xl/styles.xml", f"<styleSheet {NS}>{styles}</styleSheet>")
    return out.getvalue()


def test_delivered_listings(spark, sf0001):
    rows = jobs.workbook_ingest(spark, sf0001)
    found = rows.agg(F.count("*").alias("n"), F.count("num_rexistro").alias("a"), F.count_if(F.col("num_rexistro").rlike("^[0-9]{17}$")).alias("b"),
                     F.count("fecha_alta").alias("c"), F.count_if(F.col("fecha_alta").rlike("^[0-9-]{10} 00:00:00$")).alias("d"),
                     F.count_if(F.col("id_numcargo").contains(".")).alias("e")).first()
    assert found.n > 0 and found.a == found.b > 0 and found.c == found.d > 0 and found.e == 0
    known = spark.read.parquet(f"{sf0001}/bien_inmueble.parquet").select("id_parcela")
    assert rows.where("id_parcela is not null").join(known, "id_parcela", "left_anti").count() == 0


def registers(spark):
    """Made-up registers of one parcel with awkward text; the second unit is billed."""
    def table(mapping, rows):
        sources = [source for source, _ in mapping]
        return spark.createDataFrame([tuple(row.get(c) for c in sources) for row in rows], ", ".join(f"{c} string" for c in sources))

    unit = {"id_parcela": "P", "id_ctrl_1": "A", "id_ctrl_2": "B"}
    props = table(PROPERTY_MAP, [unit | {"id_numcargo": " 1 ", "dom_nomvia": " =1+1  ", "dom_bloque": "x"}, unit | {"id_numcargo": "0002", "dom_num_1": "007"},
                                 unit | {"id_numcargo": "3", "dom_nomvia": "a\nb", "dom_puerta": "NULL"}])
    owners = table(OWNER_MAP, [{"id_parcela": "P", "id_numcargo": str(i), "tit_nif": f"N{i}", "dom_bloque": "2020-01-01"} for i in range(4)])
    roll = table(ROLL_MAP, [{"Ref_Catastral_Fin": "P0002AB"}, {"Desc_OT": "no reference"}])
    return props, owners, roll
