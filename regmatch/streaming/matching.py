"""Matching fee entries against the property register as they arrive.

The register's references are a fixed table, written once per run and
joined to each micro-batch (a stream-static semi join).  Matches are
appended once per roll row ``(src_file, src_row)``, so late or repeated
files and restarts emit each billed entry once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regmatch.functions.text import null_tokens
from regmatch.operators.joins import distinct_keys
from regmatch.plans.prepare import PREPARED_PROPERTIES_SQL
from regmatch.plans.sqltext import nt_expr
from regmatch.spec import ROLL_TEXT, ROW_ID
from regmatch.streaming.ingest import extract_schema
from regmatch.streaming.landing import append_new

ROLL_SCHEMA = extract_schema(ROLL_TEXT)
MATCH_COLUMNS = ("src_file", "src_row", "Ref_Catastral_Fin", "NIF_SP_OT", "loaded_at")

MATCH_SCHEMA = T.StructType([ROLL_SCHEMA[c] for c in MATCH_COLUMNS])


def register_keys(prepared_props: DataFrame) -> DataFrame:
    """Distinct non-NULL full references of the prepared properties."""
    return distinct_keys(prepared_props, "id_fullref", "Ref_Catastral_Fin")


def billed_entries(stream: DataFrame, keys: DataFrame) -> DataFrame:
    """Cleaned roll rows of a stream whose reference is in ``keys``."""
    cleaned = stream.select("src_file", "src_row",
                            null_tokens(F.col("Ref_Catastral_Fin")).alias("Ref_Catastral_Fin"),
                            null_tokens(F.col("NIF_SP_OT")).alias("NIF_SP_OT"), "loaded_at")
    return cleaned.join(keys, "Ref_Catastral_Fin", "left_semi").select(*MATCH_COLUMNS)


def match_stream(spark: SparkSession, stream: DataFrame, keys_path: str, sink: str, checkpoint: str):
    """Start the matching stream against the key table at ``keys_path``."""
    keys = spark.read.parquet(keys_path)
    return (billed_entries(stream, keys).writeStream
            .foreachBatch(lambda df, bid: append_new(spark, df, sink, ROW_ID))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())


def run_matching(spark: SparkSession, stream: DataFrame, prepared_props: DataFrame, work: str) -> DataFrame:
    """Write the register's keys, match every file available now, return the matches."""
    keys_path = f"{work}/register_keys"
    register_keys(prepared_props).write.mode("overwrite").parquet(keys_path)
    match_stream(spark, stream, keys_path, f"{work}/matches", f"{work}/checkpoint").awaitTermination()
    return spark.read.schema(MATCH_SCHEMA).parquet(f"{work}/matches").select(*MATCH_COLUMNS)


# Billed roll rows, once per row, in SQL (the stream's final result).
ROLL_STREAM_MATCHING_SQL = f"""
WITH pp AS ({PREPARED_PROPERTIES_SQL})
SELECT DISTINCT src_file, src_row, Ref_Catastral_Fin, {nt_expr('NIF_SP_OT')} AS NIF_SP_OT, loaded_at
FROM padron_lixo r
WHERE EXISTS (SELECT 1 FROM pp WHERE pp.id_fullref = r.Ref_Catastral_Fin)"""
