"""Session helpers."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import SparkSession

_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executors' Python workers.

    Only code that runs Python inside tasks needs it (the workbook reader
    and writer).  The package is zipped once per Spark context and handed
    to ``addPyFile``, which distributes it with the job.
    """
    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="regmatch-pkg-")
    archive = shutil.make_archive(os.path.join(staging, "regmatch"), "zip",
                                  root_dir=os.path.dirname(package), base_dir=os.path.basename(package))
    sc.addPyFile(archive)
    _SHIPPED.add(id(sc))
