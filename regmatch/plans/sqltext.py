"""SQL spellings of the cleaning rules, for the reference queries.

The reference SQL kept beside each job states what the job returns in
plain SQL (runnable on DuckDB and Spark alike where noted), so tests can
compare the DataFrame plan with an independent formulation.
"""

from __future__ import annotations

from collections.abc import Sequence

from regmatch.spec import NA_TOKENS

_TOKENS = ", ".join("''" if t == "" else "'" + t.replace("'", "''") + "'" for t in ("", *NA_TOKENS))


def nt(col: str, alias: str | None = None) -> str:
    """``col`` with empty cells and missing-value tokens as NULL."""
    expr = f"CASE WHEN {col} IN ({_TOKENS}) THEN NULL ELSE {col} END"
    return f"{expr} AS {alias or col}"


def nt_expr(col: str) -> str:
    return f"CASE WHEN {col} IN ({_TOKENS}) THEN NULL ELSE {col} END"


def is_int(expr: str) -> str:
    """Integer text test (optional sign, ASCII digits, outer white space)."""
    return f"regexp_full_match({expr}, '\\s*[+-]?[0-9]+\\s*')"


def int_text(expr: str) -> str:
    """Canonical decimal text of integer text, NULL otherwise."""
    pat = "'^\\s*([+-]?)0*([0-9]+)\\s*$'"
    sign = f"regexp_extract({expr}, {pat}, 1)"
    digits = f"regexp_extract({expr}, {pat}, 2)"
    return (f"CASE WHEN {is_int(expr)} THEN CASE WHEN {sign} = '-' AND {digits} <> '0' "
            f"THEN '-' || {digits} ELSE {digits} END END")


def int_value(expr: str) -> str:
    """Integer text as BIGINT, NULL otherwise."""
    return f"TRY_CAST({int_text(expr)} AS BIGINT)"


def zfill(expr: str, width: int = 4) -> str:
    """Zero padding after the sign, never truncating."""
    body = f"substr({expr}, 2)"
    return (f"CASE WHEN {expr} LIKE '-%' THEN '-' || CASE WHEN length({body}) >= {width - 1} "
            f"THEN {body} ELSE lpad({body}, {width - 1}, '0') END "
            f"ELSE CASE WHEN length({expr}) >= {width} THEN {expr} ELSE lpad({expr}, {width}, '0') END END")


def clean_name(expr: str) -> str:
    """Upper case, accents folded, white space collapsed and trimmed."""
    return (f"trim(regexp_replace(translate(upper({expr}), 'ÁÉÍÓÚÜÑ', 'AEIOUUN'), "
            f"'\\s+', ' ', 'g'))")


def distinct_rows(table: str) -> str:
    """One row per (src_file, src_row) of an extract."""
    return f"SELECT DISTINCT * FROM {table}"


def mapped(mapping: Sequence[tuple[str, str]]) -> str:
    return ", ".join(nt(s, t) for s, t in mapping)


def cleaned(table: str, text_columns: Sequence[str], extra: Sequence[str] = ("loaded_at",)) -> str:
    """A cleaned extract: distinct rows, tokens nulled in the given text columns."""
    cols = ", ".join(["src_file", "src_row", *(nt(c) for c in text_columns), *extra])
    return f"SELECT {cols} FROM ({distinct_rows(table)}) d"


def property_ref(parcel="id_parcela", unit="id_numcargo", c1="id_ctrl_1", c2="id_ctrl_2") -> str:
    """Full reference of a cleaned property row (NULL if a part is missing or invalid)."""
    return f"{parcel} || ({zfill(int_text(unit))}) || {c1} || {c2}"
