"""The roll over time: who was billed for a reference and when, and the billing gap at each month's end.

The roll lists operations, in the order they were loaded.  A billing period is a
run of consecutive entries of one reference with the same payer and no
cancellation.  A reference may have a large share of all entries, so those of large
groups are cut into slices of one file each; runs are found within a slice and
joined across slices by what each slice begins and ends with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regmatch.functions.dates import utc_month
from regmatch.functions.text import trim_upper
from regmatch.operators.numbering import SHEET_ROWS, large_groups, slice_groups
from regmatch.plans import sqltext as q
from regmatch.plans.extracts import PROPERTY_REF, cleaned, property_reference
from regmatch.spec import PROPERTY_TEXT, ROLL_TEXT

REF = "Ref_Catastral_Fin"
CANCELLATION = "BAJA"


def _cancels() -> Column:
    return F.coalesce(trim_upper("Tipo_Oper_OT") == CANCELLATION, F.lit(False))


def roll_billing_periods(roll_raw: DataFrame, largest: int = SHEET_ROWS) -> DataFrame:
    """One row per billing period: ``Ref_Catastral_Fin, period, payer, starts, ends, n_entries``.

    A missing payer counts as a payer.  ``ends`` is the load time of the entry
    right after the run, NULL while it lasts.  ``largest`` is how many entries
    of a reference one task orders; more are cut into slices.
    """
    order = F.struct("loaded_at", "src_file", "src_row")
    state = F.struct(trim_upper("NIF_SP_OT").alias("payer"), _cancels().alias("cancelled"))
    rows = cleaned(roll_raw).where(F.col(REF).isNotNull()).select(
        REF, order.alias("at"), "loaded_at", "src_file", state.alias("state"))
    rows = slice_groups(rows, large_groups(rows, REF, largest), REF, ("loaded_at", "src_file"))

    # What comes before and after each slice of a large group.
    edges = rows.where("slice is not null").groupBy(REF, "slice").agg(
        F.min("loaded_at").alias("first"), F.max_by("state", "at").alias("last"))
    slices = Window.partitionBy(REF).orderBy("slice")
    edges = edges.select(F.col(REF).alias("r"), F.col("slice").alias("s"), F.lag("last").over(slices).alias("came"), F.lead("first").over(slices).alias("comes"))
    within = Window.partitionBy(REF, "slice").orderBy("at")
    rows = rows.withColumn("came_here", F.lag("state").over(within)).withColumn("comes_here", F.lead("loaded_at").over(within))
    rows = rows.join(edges, (F.col(REF) == F.col("r")) & (F.col("slice") == F.col("s")), "left")
    before = F.coalesce("came_here", "came")
    begins = ~F.col("state.cancelled") & (before.isNull() | ~F.col("state").eqNullSafe(before))
    rows = rows.select(REF, "slice", "at", "loaded_at", "state", F.coalesce("comes_here", "comes").alias("next"), begins.cast("long").alias("begins"))
    rows = rows.withColumn("local", F.sum("begins").over(within.rowsBetween(Window.unboundedPreceding, 0)))

    begun = rows.where("slice is not null").groupBy(REF, "slice").agg(F.sum("begins").alias("n"))
    earlier = F.sum("n").over(slices.rowsBetween(Window.unboundedPreceding, -1))
    begun = begun.select(F.col(REF).alias("r"), F.col("slice").alias("s"), earlier.alias("earlier"))
    rows = rows.join(begun, (F.col(REF) == F.col("r")) & (F.col("slice") == F.col("s")), "left")
    return rows.where("not state.cancelled").groupBy(REF, (F.col("local") + F.coalesce("earlier", F.lit(0))).alias("period")).agg(
        F.first("state.payer").alias("payer"), F.min("loaded_at").alias("starts"), F.max_by("next", "at").alias("ends"), F.count("*").alias("n_entries"))


def billing_gap_by_month(props_raw: DataFrame, roll_raw: DataFrame) -> DataFrame:
    """Registered, billed and unbilled references at each month's end, and those gained and lost since the month before.

    A reference is billed while its latest entry is no cancellation, from the
    month in which both the property and the entry are there.  Months are in
    UTC; none between the first and the last load is left out.
    """
    units = cleaned(props_raw).select(property_reference().alias("ref"), utc_month("loaded_at").alias("month")).where("ref is not null").groupBy("ref").agg(
        F.min("month").alias("since"))
    entries = cleaned(roll_raw).where(F.col(REF).isNotNull()).select(
        F.col(REF).alias("ref"), F.struct("loaded_at", "src_file", "src_row").alias("at"), (~_cancels()).cast("int").alias("billed"))
    # The state that a month leaves; entries before the property count once it is there.
    months = entries.join(units, "ref").groupBy("ref", F.greatest("since", utc_month("at.loaded_at")).alias("month")).agg(F.max_by("billed", "at").alias("billed"))
    change = F.col("billed") - F.lag("billed", 1, 0).over(Window.partitionBy("ref").orderBy("month"))
    changes = months.select("month", change.alias("change")).groupBy("month").agg(
        F.count_if(F.col("change") > 0).alias("n_gained"), F.count_if(F.col("change") < 0).alias("n_lost"))
    loads = props_raw.select("loaded_at").unionByName(roll_raw.select("loaded_at")).agg(
        utc_month(F.min("loaded_at")).alias("a"), utc_month(F.max("loaded_at")).alias("b")).where("a is not null")
    every = loads.select(F.explode(F.expr("sequence(a, b, interval 1 month)")).alias("month"))
    new = units.groupBy(F.col("since").alias("month")).agg(F.count("*").alias("n_new"))
    found = every.join(new, "month", "left").join(changes, "month", "left").na.fill(0)
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)  # a row per month
    billed = F.sum(F.col("n_gained") - F.col("n_lost")).over(so_far)
    return found.select("month", F.sum("n_new").over(so_far).alias("n_units"), billed.alias("n_billed"), "n_gained", "n_lost").select(
        "month", "n_units", "n_billed", (F.col("n_units") - F.col("n_billed")).alias("n_unbilled"), "n_gained", "n_lost")


_E = f"""SELECT Ref_Catastral_Fin, loaded_at, src_file, src_row, upper(trim(NIF_SP_OT)) AS payer,
       coalesce(upper(trim(Tipo_Oper_OT)) = '{CANCELLATION}', false) AS cancelled
FROM ({q.cleaned('padron_lixo', ROLL_TEXT)}) r WHERE Ref_Catastral_Fin IS NOT NULL"""

# Billing periods per reference, in SQL.
ROLL_BILLING_PERIODS_SQL = f"""
WITH e AS (SELECT *, lag(payer) OVER w AS p0, coalesce(lag(cancelled) OVER w, true) AS c0, lead(loaded_at) OVER w AS following
           FROM ({_E}) e WINDOW w AS (PARTITION BY Ref_Catastral_Fin ORDER BY loaded_at, src_file, src_row)),
g AS (SELECT *, sum(CASE WHEN NOT cancelled AND (c0 OR payer IS DISTINCT FROM p0) THEN 1 ELSE 0 END)
              OVER (PARTITION BY Ref_Catastral_Fin ORDER BY loaded_at, src_file, src_row) AS period FROM e)
SELECT Ref_Catastral_Fin, CAST(period AS BIGINT) AS period, any_value(payer) AS payer, min(loaded_at) AS starts,
       arg_max_null(following, (loaded_at, src_file, src_row)) AS ends, count(*) AS n_entries
FROM g WHERE NOT cancelled GROUP BY 1, 2"""

# The billing gap at each month's end, in SQL: every month anew from all rows loaded before it ends.
BILLING_GAP_BY_MONTH_SQL = f"""
WITH p AS (SELECT {q.property_ref()} AS ref, min(timezone('UTC', loaded_at)) AS since
           FROM ({q.cleaned('bien_inmueble', PROPERTY_TEXT)}) p GROUP BY 1),
e AS (SELECT Ref_Catastral_Fin AS ref, timezone('UTC', loaded_at) AS loaded, src_file, src_row, cancelled FROM ({_E}) e),
l AS (SELECT timezone('UTC', loaded_at) AS loaded FROM bien_inmueble UNION ALL SELECT timezone('UTC', loaded_at) FROM padron_lixo),
m AS (SELECT unnest(generate_series(date_trunc('month', min(loaded)), date_trunc('month', max(loaded)), INTERVAL 1 MONTH)) AS month FROM l),
b AS (SELECT m.month, e.ref, arg_max(cancelled, (e.loaded, src_file, src_row)) AS cancelled
      FROM m JOIN e ON e.loaded < m.month + INTERVAL 1 MONTH JOIN p ON p.ref = e.ref AND p.since < m.month + INTERVAL 1 MONTH GROUP BY 1, 2),
s AS (SELECT month, ref FROM b WHERE NOT cancelled)
SELECT CAST(m.month AS DATE) AS month, n_units, n_billed, n_units - n_billed AS n_unbilled, n_gained, n_lost FROM (
  SELECT m.month, (SELECT count(*) FROM p WHERE ref IS NOT NULL AND since < m.month + INTERVAL 1 MONTH) AS n_units,
         (SELECT count(*) FROM s WHERE s.month = m.month) AS n_billed,
         (SELECT count(*) FROM s WHERE s.month = m.month AND NOT EXISTS (
            SELECT 1 FROM s o WHERE o.ref = s.ref AND o.month = m.month - INTERVAL 1 MONTH)) AS n_gained,
         (SELECT count(*) FROM s WHERE s.month = m.month - INTERVAL 1 MONTH AND NOT EXISTS (
            SELECT 1 FROM s o WHERE o.ref = s.ref AND o.month = m.month)) AS n_lost
  FROM m) m"""
