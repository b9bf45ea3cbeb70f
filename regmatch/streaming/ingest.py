"""Landing extract rows from a stream of delivered files, once each.

Rows are read with the extract's fixed schema.  A reader would fill a column
that a file lacks with NULL, so every new file's own schema is looked up before
its rows land; a missing or differently typed column stops the stream.  Rows without a
``src_file`` or ``src_row`` go to a quarantine folder, one folder per
micro-batch, overwritten if the batch is replayed.  The others are
appended to the landing table only if their ``(src_file, src_row)`` is new,
so repeated or late deliveries and restarts add nothing twice.  Progress is
kept in the stream's checkpoint folder.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regmatch.spec import PROPERTY_TEXT, ROW_ID
from regmatch.streaming.landing import append_new

DELIVERED = "__delivered_file"


class DeliveredSchemaError(ValueError):
    """A delivered file lacks a column of its extract or has it with another type."""


def extract_schema(text_columns) -> T.StructType:
    """Schema of a raw extract: provenance, text columns, load time."""
    return T.StructType([
        T.StructField("src_file", T.StringType()), T.StructField("src_row", T.LongType()),
        *[T.StructField(c, T.StringType()) for c in text_columns],
        T.StructField("loaded_at", T.TimestampType()),
    ])


PROPERTY_SCHEMA = extract_schema(PROPERTY_TEXT)


def file_stream(spark: SparkSession, table: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """The Parquet files of a table as they arrive; ``table`` is their folder, a single file or a glob."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # A stream takes a plain path for a folder; a pattern that only the table matches may be either.
    table = table.rstrip("/")
    return reader.parquet(table if any(c in table for c in "*?[{") else f"{table[:-1]}[{table[-1]}]")


def check_files(spark: SparkSession, files: list[str], schema: T.StructType) -> None:
    """Stop with ``DeliveredSchemaError`` if a file lacks a column of ``schema`` or has it with another type.

    Reads the footer of each file, a few at a time, and no rows.
    """
    def wrong(file: str) -> list[str]:
        types = {f.name: f.dataType for f in spark.read.parquet(file).schema.fields}
        return [f"{file}: {f.name} is {types[f.name].simpleString() if f.name in types else 'missing'}"
                for f in schema.fields if types.get(f.name) != f.dataType]

    with ThreadPoolExecutor(16) as pool:
        found = [problem for problems in pool.map(wrong, files) for problem in problems]
    if found:
        raise DeliveredSchemaError("; ".join(found[:20]))


def land_batch(spark: SparkSession, batch: DataFrame, batch_id: int, landing: str, quarantine: str,
               schema: T.StructType = PROPERTY_SCHEMA) -> None:
    """Check the batch's files, quarantine rows without provenance and append the rest once per key."""
    check_files(spark, [r[0] for r in batch.select(DELIVERED).distinct().collect()], schema)
    batch = batch.drop(DELIVERED)
    bad = F.col("src_file").isNull() | F.col("src_row").isNull()
    batch.where(bad).write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")
    append_new(spark, batch.where(~bad), landing, ROW_ID)


def ingest_stream(spark: SparkSession, source: DataFrame, landing: str, quarantine: str, checkpoint: str):
    """Start the landing stream from a stream of files; returns the ``StreamingQuery``."""
    schema = source.schema
    return (source.withColumn(DELIVERED, F.col("_metadata.file_path")).writeStream
            .foreachBatch(lambda df, bid: land_batch(spark, df, bid, landing, quarantine, schema))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())


def run_ingest(spark: SparkSession, table: str, work: str,
               schema: T.StructType = PROPERTY_SCHEMA) -> None:
    """Land every file available now under ``work`` and wait for it."""
    q = ingest_stream(spark, file_stream(spark, table, schema), f"{work}/landing",
                      f"{work}/quarantine", f"{work}/checkpoint")
    q.awaitTermination()


def read_landing(spark: SparkSession, work: str, schema: T.StructType = PROPERTY_SCHEMA) -> DataFrame:
    """The landing table of ``run_ingest``, columns in extract order."""
    return spark.read.schema(schema).parquet(f"{work}/landing").select(*schema.fieldNames())


# Landed property rows: each (src_file, src_row) once, in SQL.
EXTRACT_STREAM_INGEST_SQL = "SELECT DISTINCT * FROM bien_inmueble WHERE src_file IS NOT NULL AND src_row IS NOT NULL"
