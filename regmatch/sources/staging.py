"""Staging a table as text between steps.

A prepared table is saved with every column as text and read back with
the integer columns restored, which is how a later step (or another
tool) picks it up.  Parquet keeps NULL and the empty string apart.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def stage_as_text(df: DataFrame, path: str) -> None:
    """Write ``df`` with every column cast to text."""
    df.select(*[F.col(c).cast("string").alias(c) for c in df.columns]).write.mode("errorifexists").parquet(path)


def reload_staged(spark: SparkSession, path: str, integer_columns: Sequence[str] = ()) -> DataFrame:
    """Read a staged table; ``integer_columns`` come back as bigint."""
    df = spark.read.parquet(path)
    ints = set(integer_columns)
    return df.select(*[F.col(c).cast("long").alias(c) if c in ints else F.col(c) for c in df.columns])
