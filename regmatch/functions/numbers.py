"""Integer text: validation, canonical form and zero padding.

A valid integer is an optionally signed run of ASCII digits with optional
surrounding white space, e.g. ``" 7 "``, ``"0007"`` or ``"-5"``.  Spellings
such as ``"7.0"``, ``"S/N"``, ``"1_0"`` or ``""`` are not integers.  Values
of any length are handled as text, so nothing overflows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_PATTERN = r"^\s*[+-]?[0-9]+\s*$"
_PARTS = r"^\s*([+-]?)0*([0-9]+)\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_int_text(c: Column | str) -> Column:
    """True for integer text, false for other text, NULL for NULL."""
    return _col(c).rlike(INT_PATTERN)


def _parts(c: Column) -> tuple[Column, Column, Column]:
    """``(valid, negative, digits)`` of integer text; digits without leading zeros."""
    sign = F.regexp_extract(c, _PARTS, 1)
    digits = F.regexp_extract(c, _PARTS, 2)
    return is_int_text(c), (sign == "-") & (digits != "0"), digits


def _pad(negative: Column, digits: Column, width: int) -> Column:
    """Sign and zero-padded digits, at least ``width`` characters, never truncated."""
    room = F.when(negative, F.lit(width - 1)).otherwise(F.lit(width))
    padded = F.lpad(digits, F.greatest(F.length(digits), room), F.lit("0"))
    return F.concat(F.when(negative, F.lit("-")).otherwise(F.lit("")), padded)


def int_text(c: Column | str) -> Column:
    """Canonical decimal text of an integer (``" 007"`` -> ``"7"``, ``"-0"`` -> ``"0"``).

    NULL when the input is NULL or not an integer.
    """
    valid, negative, digits = _parts(_col(c))
    return F.when(valid, F.concat(F.when(negative, F.lit("-")).otherwise(F.lit("")), digits))


def int_value(c: Column | str) -> Column:
    """The integer as a bigint; NULL when NULL, not an integer or out of range."""
    return int_text(c).try_cast("long")


def zero_pad(c: Column | str, width: int) -> Column:
    """Pad integer text with zeros after the sign to ``width`` characters.

    Text already that wide is never truncated: ``12345`` stays ``12345`` and
    ``-5`` becomes ``-005`` at width 4.  NULL stays NULL.
    """
    c = _col(c)
    negative = c.startswith("-")
    body = F.when(negative, F.substring(c, 2, 1 << 30)).otherwise(c)
    return _pad(negative, body, width)


def padded_int_text(c: Column | str, width: int) -> Column:
    """Canonical integer text zero-padded to ``width``; NULL if not an integer."""
    valid, negative, digits = _parts(_col(c))
    return F.when(valid, _pad(negative, digits, width))


def strict_int_text(c: Column | str, what: str = "value", on_invalid: str = "raise",
                    width: int | None = None) -> Column:
    """Canonical integer text (zero-padded to ``width`` if given), raising on a
    NULL or non-integer value.

    ``on_invalid="null"`` returns NULL for such values instead of failing.
    The error is raised when an action evaluates the column.
    """
    if on_invalid not in ("raise", "null"):
        raise ValueError("on_invalid must be 'raise' or 'null'")
    c = _col(c)
    value = int_text(c) if width is None else padded_int_text(c, width)
    if on_invalid == "null":
        return value
    message = F.concat(F.lit(f"invalid integer in {what}: "), F.coalesce(c, F.lit("NULL")))
    return F.coalesce(value, F.raise_error(message))
