"""Joins of the reconciliation: positional pairing, key joins, match splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SALT = "__salt"


def distinct_keys(df: DataFrame, key: str, alias: str | None = None) -> DataFrame:
    """The distinct non-NULL values of ``key``, as a one-column table.

    Partial aggregation removes repeats before the shuffle, so the key set
    costs at most one row per distinct key and map task.
    """
    out = df.select(F.col(key).alias(alias or key)).where(F.col(alias or key).isNotNull())
    return out.distinct()


def dealt(table: DataFrame) -> DataFrame:
    """``table``, which grows with the registers, for a join that deals both sides to tasks by key.

    Spark guesses the size of a table from its compressed files, so it takes
    millions of keys for a few megabytes, gathers them on the driver and sends
    them to every task.
    """
    return table.hint("merge")


def told_apart(df: DataFrame) -> list[str]:
    """The columns to deal rows to tasks by: the sheet row if there is one, else all.

    A hash of all columns would move each of them through the join, also those that nobody reads afterwards.
    """
    return [c for c in df.columns if c.startswith("src_row")] or df.columns


def null_part(df: DataFrame, key: str, parts: int = 256) -> Column:
    """A second join key that deals rows with a NULL ``key`` to many tasks instead of one; 0 for all others."""
    return F.when(F.col(key).isNull(), F.pmod(F.xxhash64(*told_apart(df)), F.lit(parts))).otherwise(0)


def spread_keys(keys: DataFrame) -> DataFrame:
    """``keys`` with ``__part``, the other side of ``null_part``: always 0, but computed, so it stays a join key."""
    return keys.withColumn("__part", F.pmod(F.xxhash64(*keys.columns), F.lit(1)))


def look_up(df: DataFrame, table: DataFrame, on: str, key: str) -> DataFrame:
    """``df`` with the other columns of ``table`` (one row per ``key``) where ``on`` equals ``key``, else NULL.

    Rows whose ``on`` is NULL find nothing and are dealt to many tasks.
    """
    found = table.withColumn("__part", F.pmod(F.xxhash64(key), F.lit(1))).withColumnRenamed(key, "__found")
    joined = df.join(dealt(found), (F.col(on) == F.col("__found")) & (null_part(df, on) == F.col("__part")), "left")
    return joined.select(*[F.col(c) for c in df.columns], *[F.col(c) for c in table.columns if c != key])


def semi_join(df: DataFrame, keys: DataFrame, key: str, keys_column: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``key`` is among the non-NULL keys of ``keys``.

    Repeated rows of ``df`` are all kept; NULL never matches.  The column
    order of ``df`` is kept (a join by name would move the key first).
    """
    ks = distinct_keys(keys, keys_column or key, key)
    return df.join(dealt(ks), key, "left_semi").select(*df.columns)


def anti_join(df: DataFrame, keys: DataFrame, key: str, keys_column: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``key`` is NULL or not among the keys of ``keys``.

    This is ``NOT EXISTS``, not ``NOT IN``: a NULL in ``keys`` removes
    nothing, and rows with a NULL ``key`` stay.
    """
    ks = spread_keys(distinct_keys(keys, keys_column or key, "__key"))
    return df.join(dealt(ks), (F.col(key) == F.col("__key")) & (null_part(df, key) == F.col("__part")), "left_anti")


def positional_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                    match_nulls: bool = True, null_salt: int = 32) -> DataFrame:
    """Full outer join on ``keys`` where, with ``match_nulls``, NULL equals NULL.

    Output: the left columns then the right columns without ``keys``; each
    key is taken from whichever side has it.  Other column names must not
    collide (see ``suffix_collisions``).

    With ``match_nulls`` every left row without a first key pairs with every
    such right row (m x n rows), as the full-outer semantics with NULL-safe keys
    demand; their other keys are not compared (a group number is NULL with its
    group).  Those pairs are spread over ``null_salt`` tasks: a left row gets a
    salt from a hash, a right row is copied once for each salt that a
    left row has.  If there is none it stays a single row, and finds nothing.
    One large group is spread by its second key.
    """
    first, values = keys[0], [c for c in right.columns if c not in keys]
    missing = F.col(first).isNull()
    if not match_nulls:
        keyed = left.where(~missing).join(right.where(~missing), list(keys), "full_outer")
        rest = left.where(missing).unionByName(right.where(missing), allowMissingColumns=True)
        return keyed.select(*left.columns, *values).unionByName(rest.select(*left.columns, *values))

    lefts = left.withColumn(_SALT, F.when(missing, F.pmod(F.xxhash64(*told_apart(left)), F.lit(null_salt))))
    salts = lefts.where(missing).agg(F.collect_set(_SALT).alias("__salts"))  # one row
    salts = F.broadcast(salts.withColumn("__one", F.pmod(F.size("__salts"), F.lit(1))))
    salted = right.join(salts, F.pmod(F.hash(first), F.lit(1)) == F.col("__one"), "left")
    rights = salted.select(*[F.col(k).alias(f"__right_{k}") for k in keys], *values,
                           F.explode_outer(F.when(missing, F.col("__salts"))).alias("__right_salt"))
    same = F.col(first).eqNullSafe(F.col(f"__right_{first}")) & F.col(_SALT).eqNullSafe(F.col("__right_salt"))
    for k in keys[1:]:
        same = same & F.when(~missing, F.col(k)).eqNullSafe(F.when(F.col(f"__right_{first}").isNotNull(), F.col(f"__right_{k}")))
    joined = lefts.join(rights, same, "full_outer")
    return joined.select(*[F.coalesce(c, f"__right_{c}").alias(c) if c in keys else F.col(c) for c in left.columns], *values)


def key_join(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "left") -> DataFrame:
    """Equi-join on ``on`` (exact text; NULL never matches), keeping left order.

    ``how`` is any Spark join type.  Non-key column names must not collide.
    """
    joined = left.join(dealt(right), list(on), how)
    rest = [c for c in right.columns if c not in on]
    return joined.select(*left.columns, *rest)


def unify_columns(a: Column, b: Column, require_equal: bool = True, fallback=None) -> Column:
    """One column from two sources.

    With ``require_equal`` the value is kept only where both are non-NULL
    and equal, else ``fallback``; without it, the first non-NULL value.
    """
    if require_equal:
        return F.when(a.isNotNull() & b.isNotNull() & (a == b), a).otherwise(F.lit(fallback))
    return F.coalesce(a, b, F.lit(fallback))
