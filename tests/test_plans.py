"""Physical plans of every job: no pairing of all rows, no row-at-a-time Python, no global windows.

Each job runs once over the smallest data folder; the plan of every table it
writes and of the table it returns is checked.
"""

import inspect

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from regmatch import jobs

JOBS = sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
              if fn.__module__ == jobs.__name__ and not name.startswith("_")
              and list(inspect.signature(fn).parameters) == ["spark", "data_dir"])

# Jobs whose work is decoding or encoding workbooks inside tasks (Arrow batches of whole files).
WORKBOOK_JOBS = {"workbook_export", "workbook_ingest"}
# Jobs whose only window without a partition runs over a bounded table: the rows
# left after a top-k limit, or one row per extract file or month.
BOUNDED_WINDOW_JOBS = {"top_holders", "top_payers", "sorted_report_export", "file_load_audit", "billing_gap_by_month"}

# Jobs that join nothing but whole registers and tables that grow with them.
REGISTER_JOBS = (
    "top_payers",
    "billed_unknown_units",
    "recoverable_roll_matches",
    "repaired_roll",
    "address_based_roll_match",
    "unbilled_after_recovery",
    "billing_recovery_by_municipality",
    "unbilled_owner_notices",
)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _global_windows(plan: str) -> int:
    """Windows whose input is gathered into one partition (a window without a partition key)."""
    lines = plan.splitlines()
    found = 0
    for i, line in enumerate(lines):
        if "Window [" not in line:
            continue
        for below in lines[i + 1:i + 4]:
            if "Exchange" in below:
                found += "SinglePartition" in below
                break
    return found


@pytest.fixture
def written_plans(monkeypatch):
    plans = []
    for method in ("parquet", "json", "csv", "save"):
        original = getattr(DataFrameWriter, method)

        def recording(self, *args, __original=original, **kwargs):
            plans.append(_plan(self._df))
            return __original(self, *args, **kwargs)
        monkeypatch.setattr(DataFrameWriter, method, recording)
    return plans


@pytest.mark.parametrize("name", JOBS)
def test_job_plan(spark, sf0001, written_plans, name):
    out = getattr(jobs, name)(spark, sf0001)
    plans = [*written_plans, _plan(out)]
    for plan in plans:
        assert "CartesianProduct" not in plan
        assert "BroadcastNestedLoopJoin" not in plan
        assert "BatchEvalPython" not in plan
        if name not in WORKBOOK_JOBS:
            assert "MapInPandas" not in plan and "ArrowEvalPython" not in plan
        if name not in BOUNDED_WINDOW_JOBS:
            assert _global_windows(plan) == 0, "window without a partition"


@pytest.mark.parametrize("name", REGISTER_JOBS)
def test_registers_are_dealt_out_by_key(spark, sf0001, written_plans, name):
    out = getattr(jobs, name)(spark, sf0001)
    for plan in [*written_plans, _plan(out)]:
        assert "BroadcastExchange" not in plan, "a table that grows with the registers is sent whole to every task"


def test_pairing_reads_each_table_a_few_times_only(spark, sf0001):
    """Numbering reads a table for its rows, its large groups (twice) and their sizes; pairing needs the left side twice."""
    plan = _plan(jobs.positional_pairing(spark, sf0001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert sum("/bien_inmueble.parquet" in line for line in scans) <= 8
    assert sum("/titular_bien_inmueble.parquet" in line for line in scans) <= 4
