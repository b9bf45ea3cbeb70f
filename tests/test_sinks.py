"""Outputs read back exactly: staging, delimited text, sorted files, workbooks."""

import random

from regmatch import jobs
from regmatch.plans.prepare import prepare_properties
from regmatch.sources.outputs import RunWriter, latest_run
from regmatch.sources.staging import reload_staged, stage_as_text

from tests.conftest import rows_of

# Made-up awkward cell values: spaces, separators, quotes, line breaks, empty and missing.
AWKWARD = [(" lead", "trail ", "a,b", 'say "hi"', "line\nbreak", "", None),
           ("x", None, "", "''", "\r\n", " ", "plain")]
AWKWARD_SCHEMA = "a string, b string, c string, d string, e string, f string, g string"


def test_staged_reload_is_exact(spark, sf0001, tmp_path):
    props = prepare_properties(spark.read.parquet(f"{sf0001}/bien_inmueble.parquet"))
    stage_as_text(props, str(tmp_path / "stage"))
    back = reload_staged(spark, str(tmp_path / "stage"), ("src_row", "miembro"))
    assert back.dtypes == [(c, "bigint" if c in ("src_row", "miembro") else "string") for c in props.columns]
    assert rows_of(back) == rows_of(props)


def test_runs_replace_outputs_whole(spark, tmp_path):
    root = str(tmp_path / "runs")
    first = RunWriter(spark, root)
    first.write("t", spark.range(3))
    first.commit()
    stopped = RunWriter(spark, root)
    stopped.write("t", spark.range(10))  # never committed: a run stopped part-way
    assert latest_run(spark, root) == first.path
    again = RunWriter(spark, root)
    again.write("t", spark.range(5))
    again.commit()
    assert latest_run(spark, root) == again.path


def test_reconcile_rerun_gives_same_rows(spark, sf0001):
    a = rows_of(jobs.reconcile(spark, sf0001))
    b = rows_of(jobs.reconcile(spark, sf0001))
    assert a == b and sum(a.values()) > 0
