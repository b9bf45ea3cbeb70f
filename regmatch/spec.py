"""Column maps and other fixed values of the register extracts.

A column map is an ordered list of ``(source column, output column)``
pairs: it fixes which extract columns a job keeps, their order and their
output names.  The maps below describe the three registers this library
reconciles; pass other maps to the same jobs to reconcile other tables.
"""

from __future__ import annotations

# Cell values that a spreadsheet reader treats as missing, besides the empty
# string.  Matching is exact: case and surrounding spaces matter.
NA_TOKENS: tuple[str, ...] = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None",
    "n/a", "nan", "null",
)

# Property register (one row per unit of a parcel).
PROPERTY_MAP: tuple[tuple[str, str], ...] = (
    ("id_parcela", "id_parcela"),
    ("id_numcargo", "numero_responsables"),
    ("id_ctrl_1", "id_ctr1"),
    ("id_ctrl_2", "id_ctr2"),
    ("dom_codvia", "codvia_bien"),
    ("dom_nomvia", "nombre_bien"),
    ("dom_num_1", "numero_bien"),
    ("dom_letra_1", "letra_bien"),
    ("dom_escalera", "escalera_bien"),
    ("dom_planta", "planta_bien"),
    ("dom_puerta", "puerta_bien"),
    ("dom_bloque", "bloque_bien"),
)

# Owner register (one row per right held over a unit).
OWNER_MAP: tuple[tuple[str, str], ...] = (
    ("id_parcela", "id_parcela"),
    ("id_numcargo", "numero_responsables"),
    ("der_codigo", "propiedad"),
    ("der_porcentaje", "porcentaje_propiedad"),
    ("der_ordinal", "der_ordinal"),
    ("tit_nif", "dni_tit"),
    ("tit_apenom", "nombre_apellidos_tit"),
    ("dom_codvia", "codvia_tit"),
    ("dom_nomvia", "domicilio_actual"),
    ("dom_escalera", "escalera"),
    ("dom_planta", "planta"),
    ("dom_puerta", "puerta"),
    ("dom_bloque", "bloque"),
)

# Waste-fee roll (one row per fee entry).  The payer postcode is not kept.
ROLL_MAP: tuple[tuple[str, str], ...] = (
    ("Desc_OT", "direccion_formato1"),
    ("Direccion_OT", "direccion_formato2"),
    ("Ref_Catastral_Fin", "id_fullref"),
    ("Direccion_SP_OT", "direccion_pagador"),
    ("NIF_SP_OT", "nif"),
    ("Nombre_SP", "nombre_apell"),
    ("Tipo_Oper_OT", "analisis"),
    ("NOMBRE_CALL_OT", "nombre_final"),
    ("NUMERO_OT", "numero_final"),
    ("ESCALERA_OT", "escalera_final"),
    ("PLANTA_OT", "planta_final"),
    ("PUERTA_OT", "puerta_final"),
)

# Extract table names, as the files of a data folder are named.
PROPERTIES = "bien_inmueble"
OWNERS = "titular_bien_inmueble"
ROLL = "padron_lixo"
WORKBOOKS = "libro_inmueble"
MUNICIPALITIES = "municipio"
STREETS = "callejero"

# Provenance columns carried by every raw extract row.
SRC_FILE = "src_file"
SRC_ROW = "src_row"
LOADED_AT = "loaded_at"
ROW_ID = (SRC_FILE, SRC_ROW)

# Names used by the reconciliation job.
GROUP_KEY = "id_parcela"
UNIT = "numero_responsables"
CONTROL_1 = "id_ctr1"
CONTROL_2 = "id_ctr2"
FULL_REF = "id_fullref"
MEMBER = "miembro"
SEPARATOR = "sep_bien_tit"
COUNT = "num_filas"

# Columns of the unbilled report: the property side without its unit,
# the separator, then the owner side without its unit and keys.
REPORT_COLUMNS: tuple[str, ...] = (
    "id_parcela", "id_ctr1", "id_ctr2", "codvia_bien", "nombre_bien",
    "numero_bien", "letra_bien", "escalera_bien", "planta_bien",
    "puerta_bien", "bloque_bien", "id_fullref", "miembro", "sep_bien_tit",
    "propiedad", "porcentaje_propiedad", "der_ordinal", "dni_tit",
    "nombre_apellidos_tit", "codvia_tit", "domicilio_actual", "escalera",
    "planta", "puerta", "bloque",
)

# Width to which a unit number is zero-padded inside a full reference.
UNIT_WIDTH = 4

# Similarity thresholds for street-name matching: accept automatically at
# or above the first, flag for review at or above the second.
AUTO_THRESHOLD = 0.97
REVIEW_THRESHOLD = 0.90

# Headers of the delivered unit listings, one workbook each.
LISTING = ("id_parcela", "id_numcargo", "dom_nomvia", "dom_num_1", "dom_codpostal", "superficie", "coeficiente",
           "num_rexistro", "fecha_alta", "referencia")

# String columns of the raw extracts, in extract order (besides src_file).
PROPERTY_TEXT = (
    "id_parcela", "id_numcargo", "id_ctrl_1", "id_ctrl_2", "dom_codvia", "dom_siglavia",
    "dom_nomvia", "dom_num_1", "dom_letra_1", "dom_escalera", "dom_planta", "dom_puerta",
    "dom_codpostal", "dom_codmun", "dom_bloque",
)
OWNER_TEXT = (
    "id_parcela", "id_numcargo", "id_ctrl_1", "id_ctrl_2", "der_codigo", "der_porcentaje",
    "der_ordinal", "tit_nif", "tit_apenom", "dom_siglavia", "dom_codvia", "dom_nomvia",
    "dom_escalera", "dom_planta", "dom_puerta", "dom_codpostal", "dom_bloque", "dom_codmun",
)
ROLL_TEXT = (
    "Desc_OT", "Direccion_OT", "Ref_Catastral_Fin", "Direccion_SP_OT", "NIF_SP_OT", "Nombre_SP",
    "CP_SP_OT", "Tipo_Oper_OT", "NOMBRE_CALL_OT", "NUMERO_OT", "ESCALERA_OT", "PLANTA_OT",
    "PUERTA_OT",
)


def _with(mapping: tuple[tuple[str, str], ...], before: str, *more: tuple[str, str]) -> dict[str, dict[str, str]]:
    """A column map as a job spec writes it, with ``more`` columns ahead of ``before``."""
    at = [source for source, _ in mapping].index(before)
    return {source: {"as": target} for source, target in (*mapping[:at], *more, *mapping[at:])}


def register_spec(data_dir: str, out_dir: str) -> dict:
    """The job spec that joins property units with their holders, for ``plans.job_spec``."""
    key = ["id_parcela", "id_numcargo", "id_ctrl_1", "id_ctrl_2"]
    return {
        "datasets": {name: {"dir": data_dir, "pattern": f"{name}.parquet", "key": key} for name in (PROPERTIES, OWNERS)},
        "columns": {
            PROPERTIES: _with(PROPERTY_MAP, "dom_bloque", ("dom_codpostal", "cod_postal_bien"), ("dom_codmun", "num_municipio_bien")),
            OWNERS: {**_with(OWNER_MAP, "dom_bloque", ("dom_codpostal", "cod_postal")), "dom_codmun": {"as": "num_municipio"}},
        },
        "join": {"left": PROPERTIES, "right": OWNERS, "how": "left", "on": [GROUP_KEY, UNIT]},
        "unify_cols": [{"name": "cod_postal_valido", "require_equal": True, "sources": ["cod_postal_bien", "cod_postal"], "else": None}],
        "builders": {"via_norm": {"using": "replace_names", "apply": "frame", "params": {
            "cols": ["nombre_bien", "domicilio_actual"], "key_cols": ["num_municipio_bien", "num_municipio"],
            "prob_auto": AUTO_THRESHOLD, "prob_review": REVIEW_THRESHOLD, "master_dir": "master", "audit_dir": "audit"}}},
        "output": {"dir": out_dir, "name": "union_padron.csv"},
    }
