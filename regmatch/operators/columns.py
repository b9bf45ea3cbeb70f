"""Column-level table operations: checking, mapping, cleaning, laying out."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regmatch.functions.text import null_tokens
from regmatch.spec import NA_TOKENS


class MissingColumnsError(ValueError):
    """A table lacks columns that a job needs."""


def require_columns(df: DataFrame, names: Iterable[str], what: str = "table") -> None:
    """Fail unless every name is a column of ``df``, compared case-sensitively.

    Spark resolves column names without regard to case, so a map naming
    ``ID_PARCELA`` would silently read ``id_parcela``; this check does not.
    """
    present = set(df.columns)
    missing = [n for n in names if n not in present]
    if missing:
        raise MissingColumnsError(f"{what} lacks column(s): {', '.join(missing)}")


def string_columns(df: DataFrame) -> list[str]:
    """Names of the ``StringType`` columns, in order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def clean_tokens(df: DataFrame, columns: Iterable[str] | None = None,
                 tokens: Iterable[str] = NA_TOKENS) -> DataFrame:
    """Turn empty cells and missing-value tokens into NULL.

    Applies to ``columns`` (default: every string column); other columns
    and the column order are unchanged.  Applying it twice changes nothing.
    """
    targets = set(string_columns(df) if columns is None else columns)
    tokens = tuple(tokens)
    return df.select(*[
        null_tokens(F.col(c), tokens).alias(c) if c in targets else F.col(c)
        for c in df.columns
    ])


def select_rename(df: DataFrame, mapping: Sequence[tuple[str, str]], keep: Sequence[str] = (),
                  clean: bool = True, what: str = "table") -> DataFrame:
    """Keep ``keep`` then the mapped columns, in map order, renamed.

    A missing source column is an error that names it.  With ``clean`` the
    mapped columns also go through ``null_tokens``.
    """
    require_columns(df, [*keep, *(s for s, _ in mapping)], what)
    mapped = [(null_tokens(F.col(s)) if clean else F.col(s)).alias(t) for s, t in mapping]
    return df.select(*[F.col(k) for k in keep], *mapped)


def derive_if_present(df: DataFrame, required: Iterable[str], name: str,
                      build: Callable[[], Column], fill_null: bool = False) -> DataFrame:
    """Add column ``name`` = ``build()`` only when all ``required`` columns exist.

    Otherwise the table is returned unchanged, or with ``name`` as a NULL
    string column when ``fill_null`` is set.
    """
    if set(required).issubset(df.columns):
        return df.withColumn(name, build())
    if fill_null:
        return df.withColumn(name, F.lit(None).cast("string"))
    return df


def separator_column(df: DataFrame, name: str) -> DataFrame:
    """Add an empty-string column, used to split two sides of a report."""
    return df.withColumn(name, F.lit(""))


def side_by_side(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Select the names of ``order`` that exist, in that order; drop the rest."""
    present = set(df.columns)
    return df.select(*[F.col(c) for c in order if c in present])


def suffix_collisions(left: DataFrame, right: DataFrame, keys: Sequence[str],
                      suffixes: tuple[str, str] = ("_bien", "_tit")) -> tuple[DataFrame, DataFrame]:
    """Suffix the non-key columns that both sides have, before a join."""
    shared = (set(left.columns) & set(right.columns)) - set(keys)
    lmap = {c: c + suffixes[0] for c in left.columns if c in shared}
    rmap = {c: c + suffixes[1] for c in right.columns if c in shared}
    return left.withColumnsRenamed(lmap), right.withColumnsRenamed(rmap)
