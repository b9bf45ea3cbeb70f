"""The billing status of every reference, while properties and fee entries both arrive as streams.

Both streams are one: a row per property or fee entry with its reference and side.
Spark keeps which rows it has seen and how many each reference has, so a batch
touches only its own references and neither side has to be complete before the
other.  Each batch writes the new counts of the references it touched.  Counts only
grow, so the largest ones are the latest, whatever batch was repeated after a stop.

Property rows without a valid unit number have no reference; a stream of its own
sets them aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regmatch.functions.numbers import is_int_text
from regmatch.functions.text import null_tokens
from regmatch.operators.columns import clean_tokens
from regmatch.plans import sqltext as q
from regmatch.plans.extracts import property_reference
from regmatch.spec import PROPERTY_TEXT, ROW_ID
from regmatch.streaming.ingest import PROPERTY_SCHEMA, file_stream
from regmatch.streaming.landing import append_new
from regmatch.streaming.matching import ROLL_SCHEMA

REF = "id_fullref"
COUNTS = f"{REF} string, n_properties long, n_entries long"


def referenced_rows(props: DataFrame, roll: DataFrame) -> DataFrame:
    """``src_file, src_row, side, id_fullref`` of the rows of both streams that have a reference."""
    cleaned = clean_tokens(props, PROPERTY_TEXT)
    left = cleaned.select(*ROW_ID, F.lit("property").alias("side"), property_reference().alias(REF))
    right = roll.select(*ROW_ID, F.lit("entry").alias("side"), null_tokens("Ref_Catastral_Fin").alias(REF))
    return left.unionByName(right).where(F.col(REF).isNotNull())


def counted(rows: DataFrame) -> DataFrame:
    """Distinct property and roll rows of each reference."""
    return rows.dropDuplicates([*ROW_ID, "side"]).groupBy(REF).agg(
        F.count_if(F.col("side") == "property").alias("n_properties"), F.count_if(F.col("side") == "entry").alias("n_entries"))


def invalid_properties(props: DataFrame) -> DataFrame:
    """Property rows whose unit number is missing or no integer."""
    return props.where(~F.coalesce(is_int_text(null_tokens("id_numcargo")), F.lit(False)))


def run_status(spark: SparkSession, props: DataFrame, roll: DataFrame, work: str) -> DataFrame:
    """Take in every file of both streams that is there now; returns the status of all references so far.

    ``work`` holds the counts, the quarantine and the progress.  Run it again
    with the same folder to go on where it stopped.
    """
    def write_counts(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{work}/counts/batch={batch_id}")

    counts = (counted(referenced_rows(props, roll)).writeStream.outputMode("update").foreachBatch(write_counts)
              .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    invalid = (invalid_properties(props).writeStream
               .foreachBatch(lambda batch, batch_id: append_new(spark, batch, f"{work}/quarantine", ROW_ID))
               .option("checkpointLocation", f"{work}/quarantine-checkpoint").trigger(availableNow=True).start())
    for stream in (counts, invalid):
        stream.awaitTermination()
    return read_status(spark, work)


def read_status(spark: SparkSession, work: str) -> DataFrame:
    """Per reference its property and roll rows, and whether it is ``billed``, ``unbilled`` or ``unknown`` to the register."""
    counts = spark.read.schema(COUNTS).parquet(f"{work}/counts/*").groupBy(REF).agg(
        F.max("n_properties").alias("n_properties"), F.max("n_entries").alias("n_entries"))
    status = (F.when(F.col("n_entries") == 0, "unbilled").when(F.col("n_properties") == 0, "unknown").otherwise("billed"))
    return counts.withColumn("status", status)


def status_of_tables(spark: SparkSession, properties: str, roll: str, work: str) -> DataFrame:
    """``run_status`` over two Parquet tables whose files arrive over time."""
    return run_status(spark, file_stream(spark, properties, PROPERTY_SCHEMA), file_stream(spark, roll, ROLL_SCHEMA), work)


# The status after all rows of both tables, in SQL.
BILLING_STATUS_STREAM_SQL = f"""
WITH p AS (SELECT {q.property_ref()} AS id_fullref, count(*) AS n FROM ({q.cleaned('bien_inmueble', PROPERTY_TEXT)}) x GROUP BY 1),
r AS (SELECT {q.nt_expr('Ref_Catastral_Fin')} AS id_fullref, count(*) AS n FROM ({q.distinct_rows('padron_lixo')}) x GROUP BY 1)
SELECT id_fullref, coalesce(p.n, 0) AS n_properties, coalesce(r.n, 0) AS n_entries,
       CASE WHEN r.n IS NULL THEN 'unbilled' WHEN p.n IS NULL THEN 'unknown' ELSE 'billed' END AS status
FROM p FULL OUTER JOIN r USING (id_fullref) WHERE id_fullref IS NOT NULL"""
