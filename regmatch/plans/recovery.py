"""How much of the billing gap the roll's broken references explain.

A unit looks unbilled when no fee entry carries its exact reference.  Some
entries do bill it, but with a reference typed in lower case or with stray
spaces, or with no usable reference and only the billed address.  These
reports repair the roll first (``plans.billing.recoverable_roll_matches``,
``plans.addresses``) and tell apart the units a repaired entry bills from
those no entry bills at all.  Everything is a key join or an aggregation:
each repaired entry contributes one reference, and units are flagged by a
left join against the distinct repaired references.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regmatch.operators.joins import dealt, distinct_keys
from regmatch.plans.addresses import address_based_roll_match
from regmatch.plans.billing import BILLED, billed_properties, recoverable_roll_matches
from regmatch.plans.extracts import PROPERTY_REF

CASE_OR_SPACES = "case_or_spaces"
ADDRESS = "address"


def unbilled_after_recovery(props_raw: DataFrame, roll_raw: DataFrame) -> DataFrame:
    """Property rows no roll entry bills exactly, and whether a repaired entry bills them.

    ``recovered_by`` is ``case_or_spaces`` when an entry's reference names
    the unit once trimmed and upper-cased, else ``address`` when an entry
    with a missing or unknown reference names it by a unique billed
    address, else NULL: still unbilled.  Rows without a full reference
    cannot be named by any entry and stay unbilled.
    """
    units = billed_properties(props_raw, roll_raw).where(~F.col(BILLED))
    by_case = distinct_keys(recoverable_roll_matches(roll_raw, props_raw), "matched_ref", "__case_ref")
    by_address = distinct_keys(
        address_based_roll_match(roll_raw, props_raw).where(F.col("status") == "matched"),
        "matched_ref", "__address_ref")
    flagged = (units.join(dealt(by_case), F.col(PROPERTY_REF) == F.col("__case_ref"), "left")
               .join(dealt(by_address), F.col(PROPERTY_REF) == F.col("__address_ref"), "left"))
    recovered = (F.when(F.col("__case_ref").isNotNull(), F.lit(CASE_OR_SPACES))
                 .when(F.col("__address_ref").isNotNull(), F.lit(ADDRESS)))
    return flagged.select("src_file", "src_row", "id_parcela", "id_numcargo", PROPERTY_REF, "dom_codmun",
                          recovered.alias("recovered_by"))


def billing_recovery_by_municipality(props_raw: DataFrame, roll_raw: DataFrame) -> DataFrame:
    """Per municipality code: units, units unbilled by exact reference, and how many repairs bill.

    The municipality is the register's code as stored (NULL is a group).
    """
    all_units = billed_properties(props_raw, roll_raw).groupBy("dom_codmun").agg(
        F.count(F.lit(1)).alias("n_units"))
    gap = unbilled_after_recovery(props_raw, roll_raw).groupBy("dom_codmun").agg(
        F.count(F.lit(1)).alias("n_unbilled_exact"),
        F.count_if(F.col("recovered_by") == CASE_OR_SPACES).alias("n_recovered_case"),
        F.count_if(F.col("recovered_by") == ADDRESS).alias("n_recovered_address"),
        F.count_if(F.col("recovered_by").isNull()).alias("n_still_unbilled"))
    out = all_units.join(dealt(gap), all_units["dom_codmun"].eqNullSafe(gap["dom_codmun"]), "left")
    zero = F.lit(0).cast("long")
    return out.select(all_units["dom_codmun"], "n_units",
                      *[F.coalesce(F.col(c), zero).alias(c) for c in
                        ("n_unbilled_exact", "n_recovered_case", "n_recovered_address", "n_still_unbilled")])
