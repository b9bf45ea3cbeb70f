"""Job outputs replaced as a whole.

A job writes every output of a run under ``<root>/runs/<run id>/`` and,
only once all of them are written, a small commit marker.  Readers take
the newest committed run, so a run stopped part-way is never visible and
outputs of different runs are never mixed.  Older runs stay in place
until their owner removes them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regmatch.sources.workspace import new_run_id

MARKER = "_committed"


class RunWriter:
    """Writes the outputs of one run, then commits them together."""

    def __init__(self, spark: SparkSession, root: str, run_id: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run_id = run_id or new_run_id()
        self.path = f"{self.root}/runs/{self.run_id}"
        self.names: list[str] = []

    def output_path(self, name: str) -> str:
        return f"{self.path}/{name}"

    def write(self, name: str, df: DataFrame, sort_by: Sequence[str] = ()) -> DataFrame:
        """Write ``df`` as Parquet output ``name``; return it read back."""
        out = df
        if sort_by:
            out = out.orderBy(*[F.col(c).asc_nulls_last() for c in sort_by])
        out.write.mode("errorifexists").parquet(self.output_path(name))
        self.names.append(name)
        return self.spark.read.parquet(self.output_path(name))

    def write_all(self, outputs: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent outputs as concurrent Spark jobs; return them read back.

        Jobs submitted from several driver threads share the cluster, so
        small outputs do not leave executors idle while each waits for the
        last task of the one before.
        """
        from concurrent.futures import ThreadPoolExecutor

        with ThreadPoolExecutor(max_workers=max(1, len(outputs))) as pool:
            futures = {name: pool.submit(self.write, name, df) for name, df in outputs.items()}
            return {name: f.result() for name, f in futures.items()}

    def commit(self) -> str:
        """Publish the run: write its marker.  Returns the run folder."""
        marker = self.spark.range(1).select(F.lit(self.run_id).alias("run_id"),
                                            F.lit(",".join(self.names)).alias("outputs"))
        marker.write.mode("errorifexists").json(f"{self.path}/{MARKER}")
        return self.path


def latest_run(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest committed run under ``root``, or None."""
    root = root.rstrip("/")
    try:
        markers = spark.read.schema("run_id string, outputs string").json(f"{root}/runs/*/{MARKER}")
        row = markers.agg(F.max("run_id").alias("run_id")).first()
    except AnalysisException:
        return None
    if row is None or row["run_id"] is None:
        return None
    return f"{root}/runs/{row['run_id']}"


def read_output(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Output ``name`` of the newest committed run under ``root``."""
    run = latest_run(spark, root)
    if run is None:
        raise FileNotFoundError(f"no committed run under {root}")
    return spark.read.parquet(f"{run}/{name}")
