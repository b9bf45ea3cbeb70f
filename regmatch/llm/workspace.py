"""Tables written once between the steps of a job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regmatch.sources.workspace import saved


def columns_but(df: DataFrame, *names: str) -> list[str]:
    """The columns of ``df`` without ``names``, in any case."""
    return [c for c in df.columns if c.lower() not in names]


def numbered(df: DataFrame, name: str) -> DataFrame:
    """``df``, saved, with a number in ``__row`` that no other row has."""
    return saved(df.withColumn("__row", F.monotonically_increasing_id()), name)
