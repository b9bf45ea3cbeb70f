"""Numbering rows within groups, safe for very large groups.

``member_number`` gives each row of a group its position 1, 2, ... in a
stated order.  A plain ``row_number()`` window would send every row of a
group to one task, and a single hot group (one parcel may hold a third of
all rows) would then sort in one task.  So the few groups with more rows than
a task should order are found first and cut into slices by the leading order
column (for extracts: the file a row came from, at most one sheet of rows).
Their slices' sizes give each slice its offset through a running sum; all other
groups are numbered in one pass and need no offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows of one group that a task may order, about as many as a spreadsheet holds.
SHEET_ROWS = 1 << 20
_LOCAL = "__local_n"
_COPY = "__copy"
_SLICE = "__slice"
_OFFSET = "__offset"
_SIZE = "__size"
_LARGE = "__large"


def member_number(df: DataFrame, key: str, order_by: Sequence[str], out: str = "miembro",
                  dedupe: bool = False, largest: int = SHEET_ROWS) -> DataFrame:
    """Add ``out``: the row's 1-based position in its ``key`` group by ``order_by``.

    Rows with a NULL key get a NULL number.  ``order_by`` must order a
    group's rows completely (for extracts ``(src_file, src_row)``); ties
    would be numbered in an arbitrary order.  The order columns must
    not be NULL in rows with a key.  With ``dedupe``, rows equal
    on ``key`` and every ``order_by`` column are kept once -- one pass does
    both jobs, since copies of a row follow each other.  ``largest`` is how many
    rows of a group one task orders.
    """
    if not order_by:
        raise ValueError("member_number needs at least one order column")
    if len(order_by) == 1:
        return _plain_number(df, key, order_by, out, dedupe)
    sub, place = order_by[0], F.struct(*order_by)
    large = large_groups(df, key, largest)
    numbered = slice_groups(df, large, key, (sub,), _SLICE)
    within = Window.partitionBy(key, _SLICE).orderBy(*[F.col(c).asc_nulls_last() for c in order_by])
    if dedupe:
        numbered = numbered.select("*", F.dense_rank().over(within).alias(_LOCAL), F.lag(place).over(within).eqNullSafe(place).alias(_COPY))
        numbered = numbered.where(~F.col(_COPY))
        size = F.count_distinct(*order_by[1:])
    else:
        numbered = numbered.withColumn(_LOCAL, F.row_number().over(within))
        size = F.count("*")

    sizes = df.join(large, F.col(key) == F.col(_LARGE)).groupBy(_LARGE, F.struct(sub).alias("__s")).agg(size.alias(_SIZE))
    running = Window.partitionBy(_LARGE).orderBy("__s").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_LARGE, "__s", F.sum(_SIZE).over(running).alias(_OFFSET))
    joined = numbered.join(F.broadcast(offsets), (F.col(key) == F.col(_LARGE)) & (F.col(_SLICE) == F.col("__s")), "left")
    number = F.when(F.col(key).isNotNull(), (F.coalesce(_OFFSET, F.lit(0)) + F.col(_LOCAL)).cast("long"))
    return joined.select(*df.columns, number.alias(out))


def large_groups(df: DataFrame, key: str, largest: int = SHEET_ROWS) -> DataFrame:
    """The keys of groups with more than ``largest`` rows, to broadcast: one at most for each ``largest`` rows."""
    sizes = df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias(_LARGE)).agg(F.count("*").alias(_SIZE))
    return F.broadcast(sizes.where(F.col(_SIZE) > largest).select(_LARGE))


def slice_groups(df: DataFrame, large: DataFrame, key: str, by: Sequence[str], out: str = "slice") -> DataFrame:
    """Add ``out``: the struct of ``by`` in rows of the ``large`` groups and those without a key, NULL in all others.

    Work that orders a group can so use ``(key, out)`` in place of ``key``: most
    groups stay whole, and only what passes between the slices of the few large
    ones needs another step.
    """
    joined = df.join(large, F.col(key) == F.col(_LARGE), "left")
    return joined.select(*df.columns, F.when(F.col(key).isNull() | F.col(_LARGE).isNotNull(), F.struct(*by)).alias(out))


def _plain_number(df: DataFrame, key: str, order_by: Sequence[str], out: str, dedupe: bool) -> DataFrame:
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_last() for c in order_by])
    if dedupe:
        df = df.dropDuplicates([key, *order_by])
    return df.withColumn(out, F.when(F.col(key).isNotNull(), F.row_number().over(w).cast("long")))
