"""Running daily counts of fee entries by load day, late files included.

Each micro-batch lands its new rows (once per ``(src_file, src_row)``)
in a table partitioned by load day, then recomputes the counts of only
the days it touched and overwrites those days of the counts table.
Distinct counts stay exact however late a file arrives, the state is the
landing table itself, and a replayed batch rewrites the same values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regmatch.functions.dates import utc_day
from regmatch.functions.text import null_tokens, trim_upper
from regmatch.plans.sqltext import nt_expr
from regmatch.spec import ROW_ID
from regmatch.streaming.landing import append_new, read_if_exists


def day_rows(batch: DataFrame) -> DataFrame:
    """The columns the daily counts need, cleaned."""
    return batch.select(
        "src_file", "src_row", utc_day(F.col("loaded_at")).alias("day"),
        null_tokens(F.col("Ref_Catastral_Fin")).alias("ref"),
        F.coalesce(trim_upper(null_tokens(F.col("Tipo_Oper_OT"))) == "BAJA", F.lit(False)).alias("baja"))


def daily_counts(rows: DataFrame) -> DataFrame:
    """Entries, distinct references and cancellations per day."""
    return rows.groupBy("day").agg(F.count(F.lit(1)).alias("n_entries"),
                                   F.count_distinct("ref").alias("n_refs"),
                                   F.count_if("baja").alias("n_bajas"))


def update_days(spark: SparkSession, batch: DataFrame, landing: str, counts: str) -> None:
    """Land a batch, then refresh the counts of the days it touched."""
    rows = day_rows(batch)
    days = [r[0] for r in rows.select("day").distinct().collect()]
    if not days:
        return
    append_new(spark, rows, landing, ROW_ID, buckets=4, partition_by=("day",))
    landed = read_if_exists(spark, landing)
    fresh = daily_counts(landed.where(F.col("day").isin(days)))
    (fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(counts))


def daily_stream(spark: SparkSession, stream: DataFrame, landing: str, counts: str, checkpoint: str):
    """Start the daily-count stream."""
    return (stream.writeStream
            .foreachBatch(lambda df, bid: update_days(spark, df, landing, counts))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())


def read_counts(spark: SparkSession, counts: str) -> DataFrame:
    """The counts table with columns in order."""
    schema = "day date, n_entries long, n_refs long, n_bajas long"
    return spark.read.schema(schema).parquet(counts).select("day", "n_entries", "n_refs", "n_bajas")


def run_daily(spark: SparkSession, stream: DataFrame, work: str) -> DataFrame:
    """Process every file available now under ``work``; return the counts."""
    daily_stream(spark, stream, f"{work}/landing", f"{work}/counts", f"{work}/checkpoint").awaitTermination()
    return read_counts(spark, f"{work}/counts")


# Daily counts over all delivered rows, in SQL (the stream's final result).
ROLL_ENTRIES_BY_LOAD_DAY_SQL = f"""
SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS day, count(*) AS n_entries,
       count(DISTINCT {nt_expr('Ref_Catastral_Fin')}) AS n_refs,
       count(*) FILTER (WHERE upper(trim({nt_expr('Tipo_Oper_OT')})) = 'BAJA') AS n_bajas
FROM (SELECT DISTINCT * FROM padron_lixo) r GROUP BY 1"""
