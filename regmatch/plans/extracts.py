"""Cleaned extracts and derived keys shared by the reports.

Reports that need no group numbering work on *cleaned* extracts: rows
repeated with the same ``src_file`` and ``src_row`` kept once, and every
text column except ``src_file`` with empty cells and missing-value tokens
turned into NULL.  Column names stay the extract's own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regmatch.functions.keys import composite_key
from regmatch.functions.numbers import int_text, int_value
from regmatch.functions.text import null_tokens
from regmatch.operators.columns import clean_tokens, string_columns
from regmatch.operators.joins import dealt, distinct_keys, null_part, spread_keys
from regmatch.operators.rows import distinct_rows
from regmatch.spec import SRC_FILE

UNIT_INT = "unit"
PROPERTY_REF = "id_fullref"


def cleaned(raw: DataFrame) -> DataFrame:
    """One row per (src_file, src_row), tokens nulled in text columns but ``src_file``."""
    return cleaned_copies(distinct_rows(raw))


def cleaned_copies(raw: DataFrame) -> DataFrame:
    """``cleaned`` with repeated rows left in, for key sets and the like, which they don't change."""
    return clean_tokens(raw, [c for c in string_columns(raw) if c != SRC_FILE])


def unit_int(col: str = "id_numcargo") -> Column:
    """The unit number as a bigint; NULL if missing or not an integer."""
    return int_value(F.col(col))


def unit_key(col: str = "id_numcargo") -> Column:
    """The unit number as canonical text of any length, to compare units by; NULL if missing or not an integer."""
    return int_text(F.col(col))


def property_reference(parcel: str = "id_parcela", unit: str = "id_numcargo",
                       c1: str = "id_ctrl_1", c2: str = "id_ctrl_2") -> Column:
    """Full reference of a cleaned property row; NULL when a part is missing or invalid."""
    return composite_key(F.col(parcel), F.col(unit), F.col(c1), F.col(c2), on_invalid="null")


def with_property_reference(props: DataFrame) -> DataFrame:
    """Cleaned property rows with ``id_fullref`` and the integer ``unit``."""
    return props.withColumn(PROPERTY_REF, property_reference()).withColumn(UNIT_INT, unit_int())


def roll_reference_keys(roll_raw: DataFrame, alias: str = PROPERTY_REF) -> DataFrame:
    """Distinct non-NULL roll references (tokens nulled), as column ``alias``.

    Deduplicating extract rows is not needed for a key set; partial
    aggregation removes repeats before the shuffle.
    """
    return distinct_keys(roll_raw.select(null_tokens(F.col("Ref_Catastral_Fin")).alias(alias)), alias)


def with_flag(df: DataFrame, keys: DataFrame, on: str, flag: str, keys_column: str | None = None) -> DataFrame:
    """Add boolean ``flag``: whether ``on`` is among the distinct keys of ``keys``.

    A left join against the distinct key set; NULL never matches.
    """
    k = keys_column or on
    marks = spread_keys(distinct_keys(keys, k, "__flag_key")).withColumn("__flag", F.lit(True))
    joined = df.join(dealt(marks), (F.col(on) == F.col("__flag_key")) & (null_part(df, on) == F.col("__part")), "left")
    return joined.select(*[F.col(c) for c in df.columns],
                         F.coalesce(F.col("__flag"), F.lit(False)).alias(flag))
