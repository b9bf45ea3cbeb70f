"""Text cleanup expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from regmatch.spec import NA_TOKENS

# Accented capitals folded by name cleaning, and their plain letters.
ACCENTED = "ÁÉÍÓÚÜÑ"
PLAIN = "AEIOUUN"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens(c: Column | str, tokens: Iterable[str] = NA_TOKENS) -> Column:
    """NULL for the empty string and each missing-value token, else the value.

    Matching is exact, so ``"na"`` or ``" NA"`` are kept as they are.
    """
    c = _col(c)
    return F.when(~c.isin("", *tokens), c)


def clean_name(c: Column | str) -> Column:
    """Upper-case, fold Spanish accents, collapse white space and trim."""
    c = _col(c)
    folded = F.translate(F.upper(c), ACCENTED, PLAIN)
    return F.trim(F.regexp_replace(folded, r"\s+", " "))


def trimmed(c: Column | str) -> Column:
    """Without outer white space of any kind."""
    return F.trim(_col(c), F.lit(" \t\n\r\f\v"))


def trim_upper(c: Column | str) -> Column:
    """Identifier normal form: outer white space removed, upper case."""
    return F.upper(trimmed(c))
