"""Pairing owners with the unit they hold, by key instead of by position.

Positional pairing shows a parcel's n-th owner beside its n-th unit,
which misattributes owners once a unit has several rights.  These jobs
join each prepared property row to the owner rows of the same parcel and
unit number (exact text, NULL never matches), keeping units without
owners.  The join key includes the unit, so a large parcel spreads over
tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regmatch.operators.joins import anti_join, unify_columns
from regmatch.plans import sqltext as q
from regmatch.plans.extracts import cleaned
from regmatch.plans.prepare import PREPARED_OWNERS_SQL, PREPARED_PROPERTIES_SQL, PREPARED_ROLL_SQL
from regmatch.spec import FULL_REF, GROUP_KEY, OWNER_TEXT, PROPERTY_TEXT, UNIT

OWNER_VALUES = ("propiedad", "porcentaje_propiedad", "der_ordinal", "dni_tit", "nombre_apellidos_tit",
                "codvia_tit", "domicilio_actual", "escalera", "planta", "puerta", "bloque")
KEYED_COLUMNS = ("src_file", "src_row", GROUP_KEY, UNIT, FULL_REF, "owner_row", *OWNER_VALUES)


def keyed_ownership(properties: DataFrame, owners: DataFrame) -> DataFrame:
    """Each prepared property row with every owner row of the same parcel and unit text."""
    o = owners.select(F.col(GROUP_KEY).alias("__p"), F.col(UNIT).alias("__u"),
                      F.col("src_row").alias("owner_row"), *OWNER_VALUES)
    joined = properties.join(o, (F.col(GROUP_KEY) == F.col("__p")) & (F.col(UNIT) == F.col("__u")), "left")
    return joined.select(*KEYED_COLUMNS)


def keyed_reconcile(properties: DataFrame, owners: DataFrame, roll: DataFrame) -> DataFrame:
    """Keyed ownership rows of units the roll does not bill (or without a reference)."""
    return anti_join(keyed_ownership(properties, owners), roll, FULL_REF)


def keyed_unbilled_counts(report: DataFrame) -> DataFrame:
    """Per parcel of the keyed report: units, rows, and units without owners."""
    unit_id = F.struct("src_file", "src_row")
    return (report.where(F.col(GROUP_KEY).isNotNull()).groupBy(GROUP_KEY).agg(
        F.count_distinct(unit_id).alias("n_units"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("owner_row").isNull()).alias("n_without_owner")))


def unified_postcode(props_raw: DataFrame, owners_raw: DataFrame) -> DataFrame:
    """Property and owner postcodes side by side, and the one both agree on.

    Rows pair properties and owners with equal parcel and unit text;
    properties without such owners appear once.
    """
    p = cleaned(props_raw).select("src_file", "src_row", GROUP_KEY, "id_numcargo",
                                  F.col("dom_codpostal").alias("cod_postal_bien"))
    o = cleaned(owners_raw).select(F.col(GROUP_KEY).alias("__p"), F.col("id_numcargo").alias("__u"),
                                   F.col("src_row").alias("owner_row"), F.col("dom_codpostal").alias("cod_postal"))
    j = p.join(o, (F.col(GROUP_KEY) == F.col("__p")) & (F.col("id_numcargo") == F.col("__u")), "left")
    return j.select("src_file", "src_row", "owner_row", "cod_postal_bien", "cod_postal",
                    unify_columns(F.col("cod_postal_bien"), F.col("cod_postal")).alias("cod_postal_valido"))



_KEYED = f"""SELECT pp.src_file, pp.src_row, pp.id_parcela, pp.numero_responsables, pp.id_fullref,
       po.src_row AS owner_row, {', '.join('po.' + c for c in OWNER_VALUES)}
FROM ({PREPARED_PROPERTIES_SQL}) pp
LEFT JOIN ({PREPARED_OWNERS_SQL}) po
  ON po.id_parcela = pp.id_parcela AND po.numero_responsables = pp.numero_responsables"""

# Property rows with the rights over the same unit, in SQL.
KEYED_OWNERSHIP_SQL = _KEYED

_KEYED_REPORT = f"""SELECT * FROM ({_KEYED}) k
WHERE k.id_fullref IS NULL OR NOT EXISTS (SELECT 1 FROM ({PREPARED_ROLL_SQL}) pr WHERE pr.id_fullref = k.id_fullref)"""

# Unbilled units with the rights really held over them, in SQL.
KEYED_RECONCILE_SQL = _KEYED_REPORT

# Per-parcel counts of the keyed report, in SQL.
KEYED_UNBILLED_COUNTS_SQL = f"""
SELECT id_parcela, count(DISTINCT (src_file, src_row)) AS n_units, count(*) AS n_rows,
       count(*) FILTER (WHERE owner_row IS NULL) AS n_without_owner
FROM ({_KEYED_REPORT}) r WHERE id_parcela IS NOT NULL GROUP BY id_parcela"""

# Postcodes agreed by both registers, in SQL.
UNIFIED_POSTCODE_SQL = f"""
SELECT p.src_file, p.src_row, o.src_row AS owner_row, p.dom_codpostal AS cod_postal_bien,
       o.dom_codpostal AS cod_postal,
       CASE WHEN p.dom_codpostal = o.dom_codpostal THEN p.dom_codpostal END AS cod_postal_valido
FROM ({q.cleaned('bien_inmueble', PROPERTY_TEXT)}) p
LEFT JOIN ({q.cleaned('titular_bien_inmueble', OWNER_TEXT)}) o
  ON o.id_parcela = p.id_parcela AND o.id_numcargo = p.id_numcargo"""
