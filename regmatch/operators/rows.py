"""Row-level operations: de-duplication, sorting, previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regmatch.spec import ROW_ID


def distinct_rows(df: DataFrame, keys: Sequence[str] = ROW_ID) -> DataFrame:
    """Keep one row per provenance key.

    Extract files are sometimes delivered twice; their rows repeat exactly
    with the same ``src_file`` and ``src_row``.  The keys are near unique,
    so the shuffle this needs is evenly spread.
    """
    return df.dropDuplicates(list(keys))


def sort_rows(df: DataFrame, *keys: str) -> DataFrame:
    """Sort ascending on ``keys`` with NULLs last (Spark's default is first)."""
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys])


def first_groups(df: DataFrame, key: str, n: int = 3) -> DataFrame:
    """All rows of the ``n`` smallest non-null values of ``key``.

    Only the distinct keys reach the top-n step (partial aggregation, then
    a bounded ``TakeOrderedAndProject``); the ``n`` keys found are joined
    back with a broadcast of at most ``n`` rows.
    """
    top = (df.select(key).where(F.col(key).isNotNull()).distinct()
           .orderBy(F.col(key).asc()).limit(n))
    return df.join(F.broadcast(top), key, "left_semi").select(*df.columns)
