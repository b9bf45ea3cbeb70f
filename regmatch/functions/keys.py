"""Composite unit references."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from regmatch.functions.numbers import strict_int_text
from regmatch.spec import UNIT_WIDTH


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unit_reference(unit: Column | str, width: int = UNIT_WIDTH, on_invalid: str = "raise") -> Column:
    """A unit number as it appears inside a full reference: integer, zero-padded."""
    return strict_int_text(unit, "unit number", on_invalid, width)


def composite_key(parcel, unit, control_1, control_2, width: int = UNIT_WIDTH,
                  on_invalid: str = "raise") -> Column:
    """Full unit reference: parcel, padded unit and the two control letters.

    NULL when the parcel or a control letter is NULL.  The unit must be an
    integer (see ``strict_int_text``).  ``concat`` is used on purpose:
    ``concat_ws`` would skip NULL parts.
    """
    return F.concat(_col(parcel), unit_reference(unit, width, on_invalid), _col(control_1), _col(control_2))


def composite_key_filled(parcel, unit, control_1, control_2, width: int = UNIT_WIDTH,
                         filler: str = "nan", on_invalid: str = "raise") -> Column:
    """Like ``composite_key`` but a missing parcel or control letter is spelled ``filler``."""
    def fill(c):
        return F.coalesce(_col(c), F.lit(filler))

    return F.concat(fill(parcel), unit_reference(unit, width, on_invalid), fill(control_1), fill(control_2))
