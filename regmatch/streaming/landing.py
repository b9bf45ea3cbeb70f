"""Idempotent appends for streaming sinks.

A micro-batch may be replayed after a failure, and the same extract file
may be delivered again much later.  ``append_new`` therefore writes only
rows whose key is not yet in the table: the batch is de-duplicated, then
anti-joined against the table's keys.  The table is partitioned by a hash
bucket of the key's leading column (for extracts, the file a row came
from), so a batch of newly delivered files touches only their own buckets
and the check reads a fraction of the table rather than all of it.  A replayed
batch adds nothing twice, and a batch stopped part-way is completed by its
replay.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET = "key_bucket"


def bucket_of(keys: Sequence[str], buckets: int) -> F.Column:
    """Stable hash bucket of the key columns."""
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def append_new(spark: SparkSession, batch: DataFrame, path: str, keys: Sequence[str],
               buckets: int = 64, partition_by: Sequence[str] = ()) -> None:
    """Append the rows of ``batch`` whose key is not yet in the table at ``path``.

    ``partition_by`` names extra partition columns; each must be a function
    of the key (copies of a row agree on it), so the duplicate check can
    read only the partitions the batch touches.  Each touched partition is
    written by several tasks (a salt from the full key), so a large batch
    is not funnelled through one task per bucket.
    """
    parts = [*partition_by, BUCKET]
    rows = batch.dropDuplicates(list(keys)).withColumn(BUCKET, bucket_of(keys[:1], buckets))
    existing = read_if_exists(spark, path)
    if existing is not None:
        touched = rows.select(*parts).distinct().collect()
        if not touched:
            return
        seen = existing
        for i, c in enumerate(parts):
            seen = seen.where(F.col(c).isin(sorted({t[i] for t in touched})))
        rows = rows.join(seen.select(*parts, *keys), [*parts, *keys], "left_anti")
    writers = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // buckets)
    salt = F.pmod(F.xxhash64(*keys), F.lit(writers))
    rows.repartition(*[F.col(c) for c in parts], salt).write.mode("append").partitionBy(*parts).parquet(path)
