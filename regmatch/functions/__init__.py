"""Column expressions used by the jobs; all run inside the JVM."""

from regmatch.functions.text import clean_name, null_tokens, trim_upper, trimmed
from regmatch.functions.numbers import (
    int_text,
    int_value,
    is_int_text,
    strict_int_text,
    zero_pad,
)
from regmatch.functions.keys import composite_key, composite_key_filled, unit_reference
from regmatch.functions.taxid import tax_id_is_valid

__all__ = [
    "clean_name",
    "composite_key",
    "composite_key_filled",
    "int_text",
    "int_value",
    "is_int_text",
    "null_tokens",
    "strict_int_text",
    "tax_id_is_valid",
    "trim_upper",
    "trimmed",
    "unit_reference",
    "zero_pad",
]
