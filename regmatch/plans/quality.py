"""Data-quality audits of the raw extracts.

Each audit reads the extracts as delivered and reports the rows or keys
that fail a rule.  Profiles over many columns unpivot them first, so one
shuffle serves every column instead of one distinct count per column.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regmatch.functions.keys import composite_key_filled
from regmatch.functions.numbers import is_int_text
from regmatch.functions.taxid import tax_id_is_valid
from regmatch.functions.text import null_tokens, trim_upper
from regmatch.operators.columns import string_columns
from regmatch.operators.rows import distinct_rows
from regmatch.plans import sqltext as q
from regmatch.plans.extracts import cleaned
from regmatch.spec import OWNER_TEXT, OWNERS, PROPERTIES, PROPERTY_TEXT, ROLL, ROLL_TEXT, SRC_FILE

KEY_PARTS = ("id_parcela", "id_numcargo", "id_ctrl_1", "id_ctrl_2")
PARCEL_ID = r"^[0-9A-Z]{14}\z"


def null_token_cleanup(raw: DataFrame) -> DataFrame:
    """Distinct rows with tokens nulled in every text column but ``src_file``."""
    return cleaned(raw)


def key_audit(extracts: Mapping[str, DataFrame], parts: Sequence[str] = KEY_PARTS) -> DataFrame:
    """Unit keys that repeat or have a NULL part, per dataset (NULLs group together)."""
    out = None
    for name, raw in extracts.items():
        c = cleaned(raw)
        g = c.groupBy(*parts).agg(F.count(F.lit(1)).alias("n_rows"))
        has_null = F.lit(False)
        for p in parts:
            has_null = has_null | F.col(p).isNull()
        g = g.select(F.lit(name).alias("dataset"), *parts, "n_rows", has_null.alias("has_null_part"))
        g = g.where((F.col("n_rows") > 1) | F.col("has_null_part"))
        out = g if out is None else out.unionByName(g)
    return out


def parcel_id_validation(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Rows whose parcel is missing or not 14 ASCII digits or capitals."""
    out = None
    for name, raw in extracts.items():
        c = cleaned(raw)
        problem = F.when(F.col("id_parcela").isNull(), "missing").when(~F.col("id_parcela").rlike(PARCEL_ID), "format")
        g = c.select(F.lit(name).alias("source"), "src_file", "src_row", "id_parcela",
                     problem.alias("problem")).where(F.col("problem").isNotNull())
        out = g if out is None else out.unionByName(g)
    return out


def tax_id_validation(owners_raw: DataFrame, roll_raw: DataFrame) -> DataFrame:
    """Distinct raw tax ids that are malformed or fail their check letter.

    Values are checked trimmed and upper-cased; NULL values are skipped.
    Rows are counted per raw spelling and source.
    """
    o = distinct_rows(owners_raw).select(F.lit("titular").alias("source"), F.col("tit_nif").alias("raw_value"))
    r = distinct_rows(roll_raw).select(F.lit("padron").alias("source"), F.col("NIF_SP_OT").alias("raw_value"))
    counts = o.unionByName(r).where(F.col("raw_value").isNotNull()).groupBy("source", "raw_value").agg(
        F.count(F.lit(1)).alias("n_rows"))
    return counts.where(~tax_id_is_valid(trim_upper(F.col("raw_value"))))


def column_null_profile(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and text column (but ``src_file``): rows, missing cells after
    token cleanup, token cells before it, and distinct non-NULL values."""
    out = None
    for name, raw in extracts.items():
        d = distinct_rows(raw)
        cols = [c for c in string_columns(d) if c != SRC_FILE]
        long = d.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw")) for c in cols])).alias("__c"))
        long = long.select("__c.column_name", "__c.raw").withColumn("value", null_tokens(F.col("raw")))
        per_value = long.groupBy("column_name", "value").agg(
            F.count(F.lit(1)).alias("__n"), F.count("raw").alias("__raw"))
        prof = per_value.groupBy("column_name").agg(
            F.sum("__n").alias("n_rows"),
            F.sum(F.when(F.col("value").isNull(), F.col("__n")).otherwise(0)).alias("n_missing"),
            F.sum(F.when(F.col("value").isNull(), F.col("__raw")).otherwise(0)).alias("n_tokens"),
            F.count("value").alias("n_distinct"))
        prof = prof.select(F.lit(name).alias("table_name"), "column_name",
                           *[F.col(c).cast("long").alias(c) for c in ("n_rows", "n_missing", "n_tokens", "n_distinct")])
        out = prof if out is None else out.unionByName(prof)
    return out


def file_load_audit(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Per delivered file: rows as stored, distinct rows, copies, load times, lateness.

    A file is late when it was first loaded before some file of the same
    dataset with a smaller name.  That needs a running maximum over files
    in name order: a window over one row per file, not per data row.
    """
    out = None
    for name, raw in extracts.items():
        f = raw.groupBy("src_file").agg(
            F.count(F.lit(1)).alias("n_delivered"),
            F.count_distinct("src_row").alias("n_rows"),
            F.min("loaded_at").alias("first_loaded"),
            F.max("loaded_at").alias("last_loaded"))
        earlier = Window.partitionBy(F.lit(name)).orderBy("src_file").rowsBetween(Window.unboundedPreceding, -1)
        whole = (F.col("n_delivered") % F.col("n_rows")) == 0
        f = f.select(F.lit(name).alias("dataset"), "src_file", "n_delivered", "n_rows",
                     F.when(whole, (F.col("n_delivered") / F.col("n_rows")).cast("long")).alias("copies"),
                     "first_loaded", "last_loaded",
                     F.coalesce(F.col("first_loaded") < F.max("first_loaded").over(earlier), F.lit(False)).alias("late"))
        out = f if out is None else out.unionByName(f)
    return out


def unit_number_quarantine(extracts: Mapping[str, DataFrame]) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Split rows by unit validity.

    Returns the quarantined rows (``source, src_file, src_row, id_parcela,
    raw_unit``) and, per dataset, the distinct raw rows with a valid unit,
    ready for preparation.
    """
    bad = None
    good = {}
    for name, raw in extracts.items():
        d = distinct_rows(raw)
        unit = null_tokens(F.col("id_numcargo"))
        valid = F.coalesce(is_int_text(unit), F.lit(False))
        good[name] = d.where(valid)
        b = d.where(~valid).select(F.lit(name).alias("source"), "src_file", "src_row",
                                   null_tokens(F.col("id_parcela")).alias("id_parcela"),
                                   F.col("id_numcargo").alias("raw_unit"))
        bad = b if bad is None else bad.unionByName(b)
    return bad, good


def property_reference_filled(props_raw: DataFrame) -> DataFrame:
    """Property references with missing text parts spelled ``nan``.

    A missing or non-integer unit fails the job, as for the full reference.
    """
    p = cleaned(props_raw)
    ref = composite_key_filled(F.col("id_parcela"), F.col("id_numcargo"), F.col("id_ctrl_1"), F.col("id_ctrl_2"))
    return p.select("src_file", "src_row", ref.alias("ref_completa"))


def glob_regex(pattern: str) -> str:
    """Regular expression for a file-name glob: ``*`` any run, ``?`` one character."""
    out = []
    for ch in pattern:
        out.append(".*" if ch == "*" else "." if ch == "?" else re.escape(ch))
    return "(?s)^" + "".join(out) + r"\z"


def select_files(raw: DataFrame, folder: str, pattern: str, path_col: str = SRC_FILE) -> DataFrame:
    """Rows whose source file lies in a folder named ``folder`` and has a name matching ``pattern``.

    The file's name is the text after the last ``/``, its folder the text
    between the last two.  ``pattern`` is a glob (``*``, ``?``) for the
    whole name; both compare case-sensitively.
    """
    parts = F.split(F.col(path_col), "/")
    return raw.where((F.try_element_at(parts, F.lit(-2)) == folder) & F.element_at(parts, -1).rlike(glob_regex(pattern)))


def file_glob_selection(props_raw: DataFrame, folder: str, pattern: str) -> DataFrame:
    """Distinct property rows of the selected files, as read."""
    sel = distinct_rows(select_files(props_raw, folder, pattern))
    return sel.select("src_file", "src_row", "id_parcela", "id_numcargo")


_P = q.cleaned("bien_inmueble", PROPERTY_TEXT)
_O = q.cleaned("titular_bien_inmueble", OWNER_TEXT)
_R = q.cleaned("padron_lixo", ROLL_TEXT)

# Token cleanup of the owner extract, in SQL.
NULL_TOKEN_CLEANUP_SQL = _O

# Repeated or incomplete unit keys, in SQL.
KEY_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{n}' AS dataset, id_parcela, id_numcargo, id_ctrl_1, id_ctrl_2, count(*) AS n_rows,
       (id_parcela IS NULL OR id_numcargo IS NULL OR id_ctrl_1 IS NULL OR id_ctrl_2 IS NULL) AS has_null_part
FROM ({src}) x GROUP BY ALL
HAVING count(*) > 1 OR bool_or(id_parcela IS NULL OR id_numcargo IS NULL OR id_ctrl_1 IS NULL OR id_ctrl_2 IS NULL)"""
    for n, src in ((PROPERTIES, _P), (OWNERS, _O)))

# Missing or malformed parcel references, in SQL.
PARCEL_ID_VALIDATION_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{n}' AS source, src_file, src_row, id_parcela,
       CASE WHEN id_parcela IS NULL THEN 'missing' ELSE 'format' END AS problem
FROM ({src}) x WHERE id_parcela IS NULL OR NOT regexp_full_match(id_parcela, '[0-9A-Z]{{14}}')"""
    for n, src in ((PROPERTIES, _P), (OWNERS, _O)))

_NAT = "regexp_full_match(v, '[0-9]{8}[A-Z]')"
_FOR = "regexp_full_match(v, '[XYZ][0-9]{7}[A-Z]')"
_COM = "regexp_full_match(v, '[ABCDEFGHJNPQRSUVW][0-9]{7}[0-9A-Z]')"
_LET = "'TRWAGMYFPDXBNJZSQVHLCKE'"

# Invalid tax ids, in SQL.
TAX_ID_VALIDATION_SQL = f"""
WITH vals AS (
  SELECT 'titular' AS source, tit_nif AS raw_value FROM (SELECT DISTINCT * FROM titular_bien_inmueble) o
  UNION ALL SELECT 'padron', NIF_SP_OT FROM (SELECT DISTINCT * FROM padron_lixo) r),
c AS (SELECT source, raw_value, upper(trim(raw_value)) AS v, count(*) AS n_rows FROM vals
      WHERE raw_value IS NOT NULL GROUP BY 1, 2)
SELECT source, raw_value, n_rows FROM c
WHERE NOT CASE
  WHEN {_NAT} THEN substr(v, 9, 1) = substr({_LET}, CAST(CAST(substr(v, 1, 8) AS BIGINT) % 23 AS INTEGER) + 1, 1)
  WHEN {_FOR} THEN substr(v, 9, 1) = substr({_LET}, CAST(((strpos('XYZ', substr(v, 1, 1)) - 1) * 10000000
                                     + CAST(substr(v, 2, 7) AS BIGINT)) % 23 AS INTEGER) + 1, 1)
  ELSE {_COM} END"""


def _profile_sql(name: str, table: str, cols: Sequence[str]) -> str:
    parts = []
    for c in cols:
        parts.append(f"""SELECT '{name}' AS table_name, '{c}' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE {q.nt_expr(c)} IS NULL) AS n_missing,
       count(*) FILTER (WHERE {c} IS NOT NULL AND {q.nt_expr(c)} IS NULL) AS n_tokens,
       count(DISTINCT {q.nt_expr(c)}) AS n_distinct
FROM (SELECT DISTINCT * FROM {table}) d""")
    return "\nUNION ALL\n".join(parts)


# Column profile of the three extracts, in SQL.
COLUMN_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile_sql(n, n, cols) for n, cols in ((PROPERTIES, PROPERTY_TEXT), (OWNERS, OWNER_TEXT), (ROLL, ROLL_TEXT)))

# Per-file delivery audit, in SQL.
FILE_LOAD_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{n}' AS dataset, src_file, n_delivered, n_rows,
       CASE WHEN n_delivered % n_rows = 0 THEN n_delivered // n_rows END AS copies,
       first_loaded, last_loaded,
       coalesce(first_loaded < max(first_loaded) OVER (ORDER BY src_file ROWS BETWEEN UNBOUNDED PRECEDING
                                                       AND 1 PRECEDING), false) AS late
FROM (SELECT src_file, count(*) AS n_delivered, count(DISTINCT src_row) AS n_rows,
             min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded FROM {n} GROUP BY src_file) f"""
    for n in (PROPERTIES, OWNERS, ROLL))

# Rows whose unit is not a valid integer, in SQL.
UNIT_NUMBER_QUARANTINE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{n}' AS source, src_file, src_row, {q.nt_expr('id_parcela')} AS id_parcela, id_numcargo AS raw_unit
FROM (SELECT DISTINCT * FROM {n}) d
WHERE NOT coalesce({q.is_int(q.nt_expr('id_numcargo'))}, false)"""
    for n in (PROPERTIES, OWNERS))

# References with missing parts spelled nan, in SQL.
PROPERTY_REFERENCE_FILLED_SQL = f"""
SELECT src_file, src_row,
       coalesce(id_parcela, 'nan') || ({q.zfill(q.int_text('id_numcargo'))}) || coalesce(id_ctrl_1, 'nan')
       || coalesce(id_ctrl_2, 'nan') AS ref_completa
FROM ({_P}) p"""

# Rows of files selected by folder and name pattern, in SQL.
FILE_GLOB_SELECTION_SQL = """
SELECT DISTINCT src_file, src_row, id_parcela, id_numcargo FROM bien_inmueble
WHERE split_part(src_file, '/', -2) = 'bien_inmueble'
  AND regexp_full_match(split_part(src_file, '/', -1), 'lote_.*_d0..\\.xlsx')"""
