"""Preparing an extract for reconciliation.

``prepare_table`` reads a raw extract and returns one prepared row per
distinct extract row: provenance, the mapped columns (tokens cleaned,
renamed), the full unit reference when the map has its parts, and the
row's position ``miembro`` within its group, ordered by file then row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regmatch.functions.keys import composite_key
from regmatch.functions.numbers import is_int_text
from regmatch.functions.text import null_tokens
from regmatch.operators.columns import derive_if_present, require_columns, select_rename
from regmatch.operators.numbering import member_number
from regmatch.plans import sqltext as q
from regmatch.spec import (
    CONTROL_1,
    CONTROL_2,
    FULL_REF,
    GROUP_KEY,
    MEMBER,
    OWNER_MAP,
    PROPERTY_MAP,
    ROLL_MAP,
    ROW_ID,
    UNIT,
    UNIT_WIDTH,
)

REFERENCE_PARTS = (GROUP_KEY, UNIT, CONTROL_1, CONTROL_2)


class InvalidUnitError(ValueError):
    """A unit number that must be an integer is missing or is not one."""


def prepare_table(raw: DataFrame, mapping: Sequence[tuple[str, str]], group_key: str,
                  order_by: Sequence[str] = ROW_ID, build_reference: bool = True,
                  on_invalid: str = "raise", what: str = "extract") -> DataFrame:
    """Map, clean, key and number one extract.

    * rows repeated with equal ``order_by`` values are kept once;
    * mapped columns keep map order, are renamed and have tokens cleaned;
    * ``id_fullref`` is added when the mapped table has all four parts; a
      NULL or non-integer unit then fails the job (``on_invalid="null"``
      makes the reference NULL instead);
    * ``miembro`` numbers each ``group_key`` group by ``order_by``, NULL
      for a NULL key.  Large groups are split by file (see
      ``member_number``), so a hot group does not land in one task.
    """
    require_columns(raw, [*order_by], what)
    df = select_rename(raw, mapping, keep=order_by, what=what)
    if build_reference:
        df = derive_if_present(
            df, REFERENCE_PARTS, FULL_REF,
            lambda: composite_key(F.col(GROUP_KEY), F.col(UNIT), F.col(CONTROL_1), F.col(CONTROL_2),
                                  UNIT_WIDTH, on_invalid))
    return member_number(df, group_key, order_by, MEMBER, dedupe=True)


def prepare_properties(raw: DataFrame, on_invalid: str = "raise") -> DataFrame:
    """Prepared property register: 12 mapped columns, ``id_fullref``, ``miembro``."""
    return prepare_table(raw, PROPERTY_MAP, GROUP_KEY, on_invalid=on_invalid, what="property extract")


def prepare_owners(raw: DataFrame) -> DataFrame:
    """Prepared owner register: 13 mapped columns and ``miembro`` (no reference)."""
    return prepare_table(raw, OWNER_MAP, GROUP_KEY, what="owner extract")


def prepare_roll(raw: DataFrame) -> DataFrame:
    """Prepared fee roll, numbered among entries of the same reference."""
    return prepare_table(raw, ROLL_MAP, FULL_REF, what="roll extract")


def invalid_units(raw: DataFrame, column: str = "id_numcargo") -> DataFrame:
    """Rows whose unit is missing (after token cleanup) or not an integer."""
    unit = null_tokens(F.col(column))
    return raw.where(~F.coalesce(is_int_text(unit), F.lit(False)))


def check_units(raw: DataFrame, column: str = "id_numcargo") -> None:
    """Fail with ``InvalidUnitError`` if any unit is not a valid integer.

    One pass over a single column; run it before writing anything so a bad
    extract stops the job with no partial output.
    """
    bad = invalid_units(raw.select(column), column).limit(1).collect()
    if bad:
        raise InvalidUnitError(f"{column} is not an integer: {bad[0][column]!r}")


def _prepared_sql(table: str, mapping, group_key: str, reference: bool) -> str:
    ref = ""
    if reference:
        unit = "numero_responsables"
        ref = (f", id_parcela || ({q.zfill(q.int_text(unit))}) || id_ctr1 || id_ctr2 AS id_fullref")
    return f"""
  SELECT *{ref},
         CASE WHEN {group_key} IS NOT NULL THEN
           row_number() OVER (PARTITION BY {group_key} ORDER BY src_file, src_row) END AS miembro
  FROM (SELECT src_file, src_row, {q.mapped(mapping)}
        FROM ({q.distinct_rows(table)}) d) m"""


# Prepared property register, in SQL.
PREPARED_PROPERTIES_SQL = _prepared_sql("bien_inmueble", PROPERTY_MAP, "id_parcela", True)
# Prepared owner register, in SQL.
PREPARED_OWNERS_SQL = _prepared_sql("titular_bien_inmueble", OWNER_MAP, "id_parcela", False)
# Prepared fee roll, in SQL.
PREPARED_ROLL_SQL = _prepared_sql("padron_lixo", ROLL_MAP, "id_fullref", False)


def _first_groups_sql(prepared: str, key: str) -> str:
    return f"""WITH p AS ({prepared})
SELECT * FROM p WHERE {key} IN (SELECT DISTINCT {key} FROM p WHERE {key} IS NOT NULL ORDER BY {key} LIMIT 3)"""


# Every prepared property row, owner row or fee entry of the three smallest parcels or references, in SQL.
FIRST_GROUPS_PREVIEW_SQL = _first_groups_sql(PREPARED_PROPERTIES_SQL, "id_parcela")
OWNER_GROUPS_PREVIEW_SQL = _first_groups_sql(PREPARED_OWNERS_SQL, "id_parcela")
ROLL_GROUPS_PREVIEW_SQL = _first_groups_sql(PREPARED_ROLL_SQL, "id_fullref")
