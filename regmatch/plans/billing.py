"""Billing reports: which units are billed, by whom, and which entries are off.

All reports read the raw extracts; none needs group numbering, so they
skip the window of the preparation step and join on full references
directly.  Key sets are distinct before they are shuffled, and every join
key is near unique per row, so a hot parcel or payer spreads over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regmatch.functions.text import clean_name, trim_upper, trimmed
from regmatch.operators.joins import anti_join, dealt, distinct_keys
from regmatch.plans import sqltext as q
from regmatch.plans.extracts import (
    PROPERTY_REF,
    cleaned,
    property_reference,
    roll_reference_keys,
    unit_key,
    with_flag,
)
from regmatch.plans.prepare import PREPARED_PROPERTIES_SQL, PREPARED_ROLL_SQL
from regmatch.spec import GROUP_KEY, OWNER_TEXT, PROPERTY_TEXT, ROLL_TEXT, ROW_ID

BILLED = "billed"


def _property_refs(props_raw: DataFrame) -> DataFrame:
    """Cleaned property rows with their full reference."""
    return cleaned(props_raw).withColumn(PROPERTY_REF, property_reference())


def billed_properties(props_raw: DataFrame, roll_raw: DataFrame) -> DataFrame:
    """Cleaned property rows with ``id_fullref`` and ``billed`` (some roll entry bills it)."""
    return with_flag(_property_refs(props_raw), roll_reference_keys(roll_raw), PROPERTY_REF, BILLED)


def unbilled_units(prepared_props: DataFrame, prepared_roll: DataFrame) -> DataFrame:
    """Prepared property rows whose reference is NULL or billed by no roll entry."""
    out = anti_join(prepared_props, prepared_roll, PROPERTY_REF)
    reason = F.when(F.col(PROPERTY_REF).isNull(), "no_reference").otherwise("not_billed")
    return out.select("src_file", "src_row", "id_parcela", "numero_responsables", PROPERTY_REF,
                      "nombre_bien", "numero_bien", reason.alias("reason"))


def billing_coverage_by_parcel(props_raw: DataFrame, roll_raw: DataFrame) -> DataFrame:
    """Per parcel: units, units with a reference, units billed, and the billed share."""
    b = billed_properties(props_raw, roll_raw).where(F.col(GROUP_KEY).isNotNull())
    out = b.groupBy(GROUP_KEY).agg(
        F.count(F.lit(1)).alias("n_units"),
        F.count(PROPERTY_REF).alias("n_keyed"),
        F.count_if(F.col(BILLED)).alias("n_billed"))
    return out.withColumn("coverage", F.col("n_billed").cast("double") / F.col("n_units").cast("double"))


def unbilled_by_municipality(props_raw: DataFrame, roll_raw: DataFrame) -> DataFrame:
    """Property rows and unbilled property rows per municipality code (NULL is a group)."""
    b = billed_properties(props_raw, roll_raw)
    return b.groupBy("dom_codmun").agg(
        F.count(F.lit(1)).alias("n_units"),
        F.count_if(~F.col(BILLED)).alias("n_unbilled"))


def billed_unknown_units(roll_raw: DataFrame, props_raw: DataFrame) -> DataFrame:
    """Roll entries with a reference that no property row has (repeats listed)."""
    roll = cleaned(roll_raw).where(F.col("Ref_Catastral_Fin").isNotNull())
    refs = _property_refs(props_raw)
    roll = roll.select(*ROW_ID, "Ref_Catastral_Fin", "NIF_SP_OT", "Nombre_SP", "Desc_OT")
    out = anti_join(roll, refs, "Ref_Catastral_Fin", PROPERTY_REF)
    return out.select("src_file", "src_row", F.col("Ref_Catastral_Fin").alias("id_fullref"),
                      F.col("NIF_SP_OT").alias("nif"), F.col("Nombre_SP").alias("nombre_apell"),
                      F.col("Desc_OT").alias("direccion_formato1"))


def recoverable_roll_matches(roll_raw: DataFrame, props_raw: DataFrame) -> DataFrame:
    """Roll entries that miss every property only through case or outer spaces.

    ``matched_ref`` is the property reference they match once both sides
    are trimmed and upper-cased (the smallest, if several differ in case).
    """
    refs = _property_refs(props_raw)
    roll = cleaned(roll_raw).where(F.col("Ref_Catastral_Fin").isNotNull())
    unmatched = anti_join(roll.select(*ROW_ID, "Ref_Catastral_Fin"), refs, "Ref_Catastral_Fin", PROPERTY_REF)
    folded = (distinct_keys(refs, PROPERTY_REF)
              .groupBy(trim_upper(F.col(PROPERTY_REF)).alias("__norm"))
              .agg(F.min(PROPERTY_REF).alias("matched_ref")))
    joined = unmatched.join(dealt(folded), trim_upper(F.col("Ref_Catastral_Fin")) == F.col("__norm"), "inner")
    return joined.select("src_file", "src_row", F.col("Ref_Catastral_Fin").alias("id_fullref"), "matched_ref")


def duplicate_billing(roll_raw: DataFrame) -> DataFrame:
    """References billed by two or more roll entries, with their payers."""
    roll = cleaned(roll_raw).where(F.col("Ref_Catastral_Fin").isNotNull())
    out = roll.groupBy("Ref_Catastral_Fin").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.count_distinct(trim_upper(F.col("NIF_SP_OT"))).alias("n_payers"),
        F.min("src_file").alias("first_file"),
        F.max("src_file").alias("last_file"))
    return out.where(F.col("n_entries") >= 2)


ROLL_REFERENCE = r"^[A-Z0-9]{14}[0-9]{4,}[A-Z]{2}\z"


def roll_reference_format(roll_raw: DataFrame) -> DataFrame:
    """Roll entries whose reference is missing ('missing'), only mis-cased or
    padded ('case'), or otherwise malformed ('format')."""
    roll = cleaned(roll_raw)
    ref = F.col("Ref_Catastral_Fin")
    problem = (F.when(ref.isNull(), "missing")
               .when(ref.rlike(ROLL_REFERENCE), None)
               .when(trim_upper(ref).rlike(ROLL_REFERENCE), "case")
               .otherwise("format"))
    return (roll.select("src_file", "src_row", "Ref_Catastral_Fin", problem.alias("problem"))
            .where(F.col("problem").isNotNull()))


def roll_operation_summary(roll_raw: DataFrame) -> DataFrame:
    """Entries per operation type (trimmed, upper-cased; NULL is a group)."""
    roll = cleaned(roll_raw)
    return roll.groupBy(trim_upper(F.col("Tipo_Oper_OT")).alias("operation")).agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.count_distinct("Ref_Catastral_Fin").alias("n_refs"),
        F.count_distinct("Tipo_Oper_OT").alias("n_spellings"))


def top_payers(roll_raw: DataFrame, props_raw: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` payers with most roll entries, and how many of those bill a unit."""
    roll = cleaned(roll_raw).withColumn("payer", trim_upper(F.col("NIF_SP_OT"))).where(F.col("payer").isNotNull())
    roll = roll.select(*ROW_ID, "payer", "Ref_Catastral_Fin")
    flagged = with_flag(roll, _property_refs(props_raw), "Ref_Catastral_Fin", "matched", PROPERTY_REF)
    counts = flagged.groupBy("payer").agg(F.count(F.lit(1)).alias("n_entries"),
                                          F.count_if(F.col("matched")).alias("n_matched"))
    return _ranked(counts, F.col("n_entries").desc(), F.col("payer").asc(), n)


def _ranked(df: DataFrame, primary, secondary, n: int) -> DataFrame:
    """Top ``n`` rows by the given order with ``rank`` 1..n (ties broken by ``secondary``)."""
    top = df.orderBy(primary, secondary).limit(n)
    w = Window.orderBy(primary, secondary)
    return top.select(F.row_number().over(w).cast("long").alias("rank"), *df.columns)


def payer_not_holder(roll_raw: DataFrame, props_raw: DataFrame, owners_raw: DataFrame) -> DataFrame:
    """Billed roll entries whose payer holds no right over the billed unit.

    Roll rows link to units through the exact full reference; units link
    to owner rows by parcel and integer unit.  Tax ids compare trimmed
    and upper-cased.  ``n_holders`` counts the unit's owner rows.
    """
    refs = _property_refs(props_raw).where(F.col(PROPERTY_REF).isNotNull())
    units = refs.select(F.col(PROPERTY_REF).alias("__ref"), F.col(GROUP_KEY).alias("__p"),
                        unit_key().alias("__u")).distinct()
    roll = cleaned(roll_raw).where(F.col("NIF_SP_OT").isNotNull())
    linked = roll.join(dealt(units), F.col("Ref_Catastral_Fin") == F.col("__ref"), "inner")
    owners = cleaned(owners_raw).select(F.col(GROUP_KEY).alias("__p"), unit_key().alias("__u"),
                                        trim_upper(F.col("tit_nif")).alias("__nif"))
    owners = owners.where(F.col("__p").isNotNull() & F.col("__u").isNotNull())
    holders = owners.groupBy("__p", "__u").agg(F.count(F.lit(1)).alias("n_holders"))
    held = owners.where(F.col("__nif").isNotNull()).select("__p", "__u", "__nif").distinct()
    payer = linked.withColumn("__nif", trim_upper(F.col("NIF_SP_OT")))
    not_held = payer.join(dealt(held), ["__p", "__u", "__nif"], "left_anti")
    out = not_held.join(dealt(holders), ["__p", "__u"], "left")
    return out.select("src_file", "src_row", "Ref_Catastral_Fin", "NIF_SP_OT",
                      F.coalesce(F.col("n_holders"), F.lit(0)).cast("long").alias("n_holders"))


def roll_address_mismatch(roll_raw: DataFrame, props_raw: DataFrame) -> DataFrame:
    """Billed entries whose street or house number differs from the unit's register address.

    Streets compare as cleaned names; numbers trimmed; a NULL on either
    side counts as a difference.
    """
    refs = _property_refs(props_raw).where(F.col(PROPERTY_REF).isNotNull()).select(
        F.col(PROPERTY_REF).alias("__ref"), F.col("src_file").alias("property_file"),
        F.col("src_row").alias("property_row"), "dom_nomvia", "dom_num_1")
    roll = cleaned(roll_raw).where(F.col("Ref_Catastral_Fin").isNotNull())
    linked = roll.join(dealt(refs), F.col("Ref_Catastral_Fin") == F.col("__ref"), "inner")
    street_same = clean_name(F.col("NOMBRE_CALL_OT")) == clean_name(F.col("dom_nomvia"))
    number_same = trimmed("NUMERO_OT") == trimmed("dom_num_1")
    out = linked.select("src_file", "src_row", "property_file", "property_row", "NOMBRE_CALL_OT", "dom_nomvia",
                        (~F.coalesce(street_same, F.lit(False))).alias("street_differs"),
                        (~F.coalesce(number_same, F.lit(False))).alias("number_differs"))
    return out.where(F.col("street_differs") | F.col("number_differs"))


_PROPS = q.cleaned("bien_inmueble", PROPERTY_TEXT)
_ROLL = q.cleaned("padron_lixo", ROLL_TEXT)
_REFS = f"SELECT *, {q.property_ref()} AS id_fullref FROM ({_PROPS}) p"
_ROLL_KEYS = f"SELECT DISTINCT {q.nt_expr('Ref_Catastral_Fin')} AS k FROM padron_lixo"
_BILLED = f"""SELECT r.*, EXISTS (SELECT 1 FROM ({_ROLL_KEYS}) k WHERE k.k = r.id_fullref) AS billed
FROM ({_REFS}) r"""

# Per-parcel billing coverage, in SQL.
BILLING_COVERAGE_BY_PARCEL_SQL = f"""
SELECT id_parcela, count(*) AS n_units, count(id_fullref) AS n_keyed,
       count(*) FILTER (WHERE billed) AS n_billed,
       CAST(count(*) FILTER (WHERE billed) AS DOUBLE) / count(*) AS coverage
FROM ({_BILLED}) b WHERE id_parcela IS NOT NULL GROUP BY id_parcela"""

# Units and unbilled units per municipality code, in SQL.
UNBILLED_BY_MUNICIPALITY_SQL = f"""
SELECT dom_codmun, count(*) AS n_units, count(*) FILTER (WHERE NOT billed) AS n_unbilled
FROM ({_BILLED}) b GROUP BY dom_codmun"""

# Roll entries billing an unknown reference, in SQL.
BILLED_UNKNOWN_UNITS_SQL = f"""
SELECT src_file, src_row, Ref_Catastral_Fin AS id_fullref, NIF_SP_OT AS nif, Nombre_SP AS nombre_apell,
       Desc_OT AS direccion_formato1
FROM ({_ROLL}) r
WHERE Ref_Catastral_Fin IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ({_REFS}) p WHERE p.id_fullref = r.Ref_Catastral_Fin)"""

# Roll entries recoverable by folding case and outer spaces, in SQL.
RECOVERABLE_ROLL_MATCHES_SQL = f"""
WITH refs AS ({_REFS})
SELECT r.src_file, r.src_row, r.Ref_Catastral_Fin AS id_fullref, f.matched_ref
FROM ({_ROLL}) r
JOIN (SELECT upper(trim(id_fullref)) AS norm, min(id_fullref) AS matched_ref FROM refs
      WHERE id_fullref IS NOT NULL GROUP BY 1) f ON f.norm = upper(trim(r.Ref_Catastral_Fin))
WHERE NOT EXISTS (SELECT 1 FROM refs p WHERE p.id_fullref = r.Ref_Catastral_Fin)"""

# References billed more than once, in SQL.
DUPLICATE_BILLING_SQL = f"""
SELECT Ref_Catastral_Fin, count(*) AS n_entries, count(DISTINCT upper(trim(NIF_SP_OT))) AS n_payers,
       min(src_file) AS first_file, max(src_file) AS last_file
FROM ({_ROLL}) r WHERE Ref_Catastral_Fin IS NOT NULL
GROUP BY Ref_Catastral_Fin HAVING count(*) >= 2"""

# Malformed roll references, in SQL.
ROLL_REFERENCE_FORMAT_SQL = f"""
SELECT * FROM (
  SELECT src_file, src_row, Ref_Catastral_Fin,
         CASE WHEN Ref_Catastral_Fin IS NULL THEN 'missing'
              WHEN regexp_full_match(Ref_Catastral_Fin, '[A-Z0-9]{{14}}[0-9]{{4,}}[A-Z]{{2}}') THEN NULL
              WHEN regexp_full_match(upper(trim(Ref_Catastral_Fin)), '[A-Z0-9]{{14}}[0-9]{{4,}}[A-Z]{{2}}') THEN 'case'
              ELSE 'format' END AS problem
  FROM ({_ROLL}) r) x
WHERE problem IS NOT NULL"""

# Entries per operation type, in SQL.
ROLL_OPERATION_SUMMARY_SQL = f"""
SELECT upper(trim(Tipo_Oper_OT)) AS operation, count(*) AS n_entries,
       count(DISTINCT Ref_Catastral_Fin) AS n_refs, count(DISTINCT Tipo_Oper_OT) AS n_spellings
FROM ({_ROLL}) r GROUP BY 1"""

# The twenty payers with most entries, in SQL.
TOP_PAYERS_SQL = f"""
WITH refs AS (SELECT DISTINCT id_fullref FROM ({_REFS}) p WHERE id_fullref IS NOT NULL),
c AS (SELECT upper(trim(NIF_SP_OT)) AS payer, count(*) AS n_entries,
             count(*) FILTER (WHERE Ref_Catastral_Fin IN (SELECT id_fullref FROM refs)) AS n_matched
      FROM ({_ROLL}) r WHERE NIF_SP_OT IS NOT NULL GROUP BY 1)
SELECT row_number() OVER (ORDER BY n_entries DESC, payer) AS rank, payer, n_entries, n_matched
FROM c ORDER BY n_entries DESC, payer LIMIT 20"""

# Billed entries whose payer holds no right over the unit, in SQL.
PAYER_NOT_HOLDER_SQL = f"""
WITH units AS (SELECT DISTINCT id_fullref, id_parcela AS p, {q.int_value('id_numcargo')} AS u
               FROM ({_REFS}) x WHERE id_fullref IS NOT NULL),
o AS (SELECT id_parcela AS p, {q.int_value('id_numcargo')} AS u, upper(trim(tit_nif)) AS nif
      FROM ({q.cleaned('titular_bien_inmueble', OWNER_TEXT)}) t),
o2 AS (SELECT * FROM o WHERE p IS NOT NULL AND u IS NOT NULL)
SELECT r.src_file, r.src_row, r.Ref_Catastral_Fin, r.NIF_SP_OT,
       (SELECT count(*) FROM o2 WHERE o2.p = units.p AND o2.u = units.u) AS n_holders
FROM ({_ROLL}) r JOIN units ON units.id_fullref = r.Ref_Catastral_Fin
WHERE r.NIF_SP_OT IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM o2 WHERE o2.p = units.p AND o2.u = units.u
                  AND o2.nif = upper(trim(r.NIF_SP_OT)))"""

# Billed entries whose address differs from the register, in SQL.
ROLL_ADDRESS_MISMATCH_SQL = f"""
SELECT * FROM (
  SELECT r.src_file, r.src_row, p.src_file AS property_file, p.src_row AS property_row,
         r.NOMBRE_CALL_OT, p.dom_nomvia,
         NOT coalesce({q.clean_name('r.NOMBRE_CALL_OT')} = {q.clean_name('p.dom_nomvia')}, false) AS street_differs,
         NOT coalesce(trim(r.NUMERO_OT) = trim(p.dom_num_1), false) AS number_differs
  FROM ({_ROLL}) r JOIN ({_REFS}) p ON p.id_fullref = r.Ref_Catastral_Fin) x
WHERE street_differs OR number_differs"""


# Unbilled prepared property rows with the reason, in SQL.
UNBILLED_UNITS_SQL = f"""
WITH pp AS ({PREPARED_PROPERTIES_SQL}), pr AS ({PREPARED_ROLL_SQL})
SELECT src_file, src_row, id_parcela, numero_responsables, id_fullref, nombre_bien, numero_bien,
       CASE WHEN id_fullref IS NULL THEN 'no_reference' ELSE 'not_billed' END AS reason
FROM pp WHERE id_fullref IS NULL OR NOT EXISTS (SELECT 1 FROM pr WHERE pr.id_fullref = pp.id_fullref)"""
