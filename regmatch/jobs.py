"""Ready-to-run jobs over a data folder.

Each function takes a ``SparkSession`` and a folder holding the extracts
as ``<name>.parquet`` (``bien_inmueble``, ``titular_bien_inmueble``,
``padron_lixo``, ``municipio``, ``callejero``) and returns its result as a
DataFrame.  Jobs that write outputs put them in a fresh folder under the
session's shared folder (``spark.checkpoint.dir``) and return what they
wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regmatch.operators.rows import first_groups
from regmatch.plans import (
    addresses,
    billing,
    builders,
    exports,
    history,
    holdings,
    identity,
    job_spec,
    keyed,
    network,
    notices,
    periods,
    quality,
    recovery,
    repair,
    schema_check,
    street_model,
    streets,
    updates,
)
from regmatch.plans import prepare as prep
from regmatch.plans import reconcile as rec
from regmatch.sources.extracts import read_table
from regmatch.sources.outputs import RunWriter
from regmatch.sources.staging import reload_staged, stage_as_text
from regmatch.sources.workbook import read_workbooks, workbook_rows, write_workbooks
from regmatch.sources.workspace import job_dir, shared_dir
from regmatch.streaming import daily, ingest, matching, status
from regmatch.spec import LISTING, OWNERS, PROPERTIES, PROPERTY_MAP, ROLL, STREETS, WORKBOOKS, register_spec


def _raw(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, PROPERTIES), read_table(spark, data_dir, OWNERS),
            read_table(spark, data_dir, ROLL))


def _write_one(spark: SparkSession, job: str, name: str, df: DataFrame) -> DataFrame:
    run = RunWriter(spark, job_dir(spark, job))
    out = run.write(name, df)
    run.commit()
    return out


def prepare_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared property register, written and read back."""
    raw = read_table(spark, data_dir, PROPERTIES)
    prep.check_units(raw)
    return _write_one(spark, "prepare_properties", "bienes", prep.prepare_properties(raw))


def prepare_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared owner register, written and read back."""
    return _write_one(spark, "prepare_owners", "titulares",
                      prep.prepare_owners(read_table(spark, data_dir, OWNERS)))


def prepare_roll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared fee roll, written and read back."""
    return _write_one(spark, "prepare_roll", "lixo", prep.prepare_roll(read_table(spark, data_dir, ROLL)))


def positional_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Property and owner rows paired by parcel and position."""
    props = prep.prepare_properties(read_table(spark, data_dir, PROPERTIES))
    owners = prep.prepare_owners(read_table(spark, data_dir, OWNERS))
    return rec.positional_pairing(props, owners)


def roll_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll entries that bill a registered unit."""
    props = prep.prepare_properties(read_table(spark, data_dir, PROPERTIES))
    return rec.roll_matches(prep.prepare_roll(read_table(spark, data_dir, ROLL)), props)


def reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reconciliation job: writes its six outputs, returns the report."""
    return rec.run_reconcile(spark, *_raw(spark, data_dir), job_dir(spark, "reconcile")).report


def reconcile_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reconciliation run again into this data folder's fixed output folder.

    Returns the report of the newest complete run; a run stopped part-way
    never shows, and a rerun replaces all six outputs together.
    """
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    root = f"{shared_dir(spark)}/regmatch/reconcile_rerun/{digest}"
    return rec.rerun_reconcile(spark, *_raw(spark, data_dir), root)


def positional_misattribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per parcel, positional pairs that show another unit's owner."""
    props, owners, _ = _prepared(spark, data_dir)
    return rec.positional_misattribution(props, owners)


def unbilled_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbilled report rows per parcel, written and read back."""
    return _write_one(spark, "unbilled_counts", "conteo_filas_por_id",
                      rec.reconcile(*_raw(spark, data_dir)).counts)


def _tables(spark: SparkSession, data_dir: str, *names: str):
    return [read_table(spark, data_dir, n) for n in names]


def _prepared(spark: SparkSession, data_dir: str):
    props_raw, owners_raw, roll_raw = _raw(spark, data_dir)
    return (prep.prepare_properties(props_raw), prep.prepare_owners(owners_raw), prep.prepare_roll(roll_raw))


# Billing -------------------------------------------------------------------

def unbilled_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Property units that no roll entry bills."""
    props, _, roll = _prepared(spark, data_dir)
    return billing.unbilled_units(props, roll)


def billing_coverage_by_parcel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, keyed units and billed units per parcel."""
    return billing.billing_coverage_by_parcel(*_tables(spark, data_dir, PROPERTIES, ROLL))


def unbilled_by_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and unbilled units per municipality code."""
    return billing.unbilled_by_municipality(*_tables(spark, data_dir, PROPERTIES, ROLL))


def billed_unknown_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll entries billing a reference the register lacks."""
    return billing.billed_unknown_units(*_tables(spark, data_dir, ROLL, PROPERTIES))


def recoverable_roll_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll entries that match a unit once case and outer spaces are ignored."""
    return billing.recoverable_roll_matches(*_tables(spark, data_dir, ROLL, PROPERTIES))


def duplicate_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """References billed more than once."""
    return billing.duplicate_billing(read_table(spark, data_dir, ROLL))


def roll_reference_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll entries with a missing or malformed reference."""
    return billing.roll_reference_format(read_table(spark, data_dir, ROLL))


def roll_operation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries per operation type."""
    return billing.roll_operation_summary(read_table(spark, data_dir, ROLL))


def top_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty payers with most entries."""
    return billing.top_payers(*_tables(spark, data_dir, ROLL, PROPERTIES))


def address_based_roll_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries with a missing or unknown reference, matched to units by address."""
    return addresses.address_based_roll_match(*_tables(spark, data_dir, ROLL, PROPERTIES))


def unbilled_after_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units unbilled by exact reference, marked when a repaired roll entry bills them."""
    return recovery.unbilled_after_recovery(*_tables(spark, data_dir, PROPERTIES, ROLL))


def billing_recovery_by_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per municipality: the billing gap and how much repaired roll entries close it."""
    return recovery.billing_recovery_by_municipality(*_tables(spark, data_dir, PROPERTIES, ROLL))


def payer_not_holder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed entries whose payer holds no right over the unit."""
    return billing.payer_not_holder(*_tables(spark, data_dir, ROLL, PROPERTIES, OWNERS))


def roll_address_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed entries whose address differs from the register."""
    return billing.roll_address_mismatch(*_tables(spark, data_dir, ROLL, PROPERTIES))


# The roll brought in line --------------------------------------------------

# Addresses of the roll in one text; repairs compare their parts, which have columns of their own.
SPELLED_OUT = ("Desc_OT", "Direccion_OT", "Direccion_SP_OT")


def repaired_roll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fee entry with the registered unit it bills, wherever that can be told."""
    roll, props = _tables(spark, data_dir, ROLL, PROPERTIES)
    prep.check_units(props)
    return _write_one(spark, "repaired_roll", "lixo", repair.repaired_roll(repair.repaired_entries(roll.drop(*SPELLED_OUT), props)))


def repaired_rights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every owner row with the registered unit it concerns, wherever that can be told."""
    return _write_one(spark, "repaired_rights", "titulares",
                      repair.repaired_rights(repair.repaired_owners(*_tables(spark, data_dir, OWNERS, PROPERTIES))))


def roll_update_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The operations that bring the fee roll in line with the registers."""
    roll, props, owners = _tables(spark, data_dir, ROLL, PROPERTIES, OWNERS)
    prep.check_units(props)
    run = RunWriter(spark, job_dir(spark, "roll_update_proposals"))
    entries = run.write("entries", repair.repaired_entries(roll.drop(*SPELLED_OUT, "Nombre_SP"), props))
    out = run.write("proposals", updates.roll_update_proposals(updates.reference_status(entries, props, owners)))
    run.commit()
    return out


def next_roll(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fee roll once every proposed operation is carried out."""
    roll, props, owners, streets_raw = _tables(spark, data_dir, ROLL, PROPERTIES, OWNERS, STREETS)
    prep.check_units(props)
    run = RunWriter(spark, job_dir(spark, "next_roll"))
    entries = run.write("entries", repair.repaired_entries(roll.drop(*SPELLED_OUT), props))
    compared = updates.reference_status(entries, props, owners)
    out = run.write("roll", updates.next_roll(compared, entries, props, owners, streets_raw))
    run.commit()
    return out


def unbilled_owner_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The letters about unbilled units, one per holder."""
    roll, props, owners = _tables(spark, data_dir, ROLL, PROPERTIES, OWNERS)
    prep.check_units(props)
    entries, rights = repair.repaired_entries(roll.drop(*SPELLED_OUT, "Nombre_SP"), props), repair.repaired_owners(owners, props)
    return _write_one(spark, "unbilled_owner_notices", "notices", notices.unbilled_owner_notices(entries, rights, props))


def roll_billing_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who was billed for each reference, and from when to when."""
    return periods.roll_billing_periods(read_table(spark, data_dir, ROLL))


def billing_gap_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered, billed and unbilled units at the end of each month."""
    props, roll = _tables(spark, data_dir, PROPERTIES, ROLL)
    prep.check_units(props)
    return periods.billing_gap_by_month(props, roll)


# Holdings ------------------------------------------------------------------

def owners_without_property(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rights over units the register lacks."""
    return holdings.owners_without_property(*_tables(spark, data_dir, OWNERS, PROPERTIES))


def properties_without_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units without recorded rights."""
    return holdings.properties_without_owner(*_tables(spark, data_dir, PROPERTIES, OWNERS))


def share_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units whose ownership shares do not add up."""
    return holdings.share_total_check(read_table(spark, data_dir, OWNERS))


def holder_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rights, units, parcels and unbilled units per holder."""
    return holdings.holder_portfolio(*_tables(spark, data_dir, OWNERS, PROPERTIES, ROLL))


def top_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty holders with most units."""
    return holdings.top_holders(read_table(spark, data_dir, OWNERS))


def parcel_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parcels by number of property rows."""
    return holdings.parcel_size_distribution(read_table(spark, data_dir, PROPERTIES))


def rights_per_unit_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units by number of recorded rights."""
    return holdings.rights_per_unit_distribution(*_tables(spark, data_dir, PROPERTIES, OWNERS))


def nonresident_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rights held from another municipality, per property municipality."""
    return holdings.nonresident_holders(*_tables(spark, data_dir, OWNERS, PROPERTIES))


def holder_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tax ids recorded under several names."""
    return holdings.holder_name_variants(*_tables(spark, data_dir, OWNERS, ROLL))


def approx_holders_by_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct holders per holder municipality."""
    return holdings.approx_holders_by_municipality(read_table(spark, data_dir, OWNERS))


def approx_parcel_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of parcel sizes."""
    return holdings.approx_parcel_size_quantiles(read_table(spark, data_dir, PROPERTIES))


def co_holder_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holders grouped into ownership networks."""
    return network.co_holder_groups(spark, read_table(spark, data_dir, OWNERS))


def holder_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holder and payer records linked into persons and companies."""
    return identity.holder_identity_resolution(spark, *_tables(spark, data_dir, OWNERS, ROLL))


# Quality -------------------------------------------------------------------

def null_token_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The owner extract with missing-value tokens as NULL."""
    return quality.null_token_cleanup(read_table(spark, data_dir, OWNERS))


def key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated or incomplete unit keys, written and read back."""
    props, owners = _tables(spark, data_dir, PROPERTIES, OWNERS)
    return _write_one(spark, "key_audit", "key_audit", quality.key_audit({PROPERTIES: props, OWNERS: owners}))


def parcel_id_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a missing or malformed parcel."""
    props, owners = _tables(spark, data_dir, PROPERTIES, OWNERS)
    return quality.parcel_id_validation({PROPERTIES: props, OWNERS: owners})


def tax_id_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed tax ids of holders and payers."""
    return quality.tax_id_validation(*_tables(spark, data_dir, OWNERS, ROLL))


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, token and distinct counts per extract column."""
    return quality.column_null_profile(dict(zip((PROPERTIES, OWNERS, ROLL), _raw(spark, data_dir))))


def file_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery audit per extract file."""
    return quality.file_load_audit(dict(zip((PROPERTIES, OWNERS, ROLL), _raw(spark, data_dir))))


def extract_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mapped columns present and textual, per extract."""
    return schema_check.schema_report(spark, dict(zip((PROPERTIES, OWNERS, ROLL), _raw(spark, data_dir))))


def unit_number_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with an invalid unit number set aside; the valid rows are prepared.

    One committed run holds the quarantine and the prepared property and
    owner tables built from the valid rows; the quarantine is returned.
    """
    props, owners = _tables(spark, data_dir, PROPERTIES, OWNERS)
    bad, good = quality.unit_number_quarantine({PROPERTIES: props, OWNERS: owners})
    run = RunWriter(spark, job_dir(spark, "unit_number_quarantine"))
    out = run.write_all({"quarantine": bad, "bienes": prep.prepare_properties(good[PROPERTIES]),
                         "titulares": prep.prepare_owners(good[OWNERS])})
    run.commit()
    return out["quarantine"]


def property_reference_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Property references with missing parts spelled nan."""
    return quality.property_reference_filled(read_table(spark, data_dir, PROPERTIES))


def file_glob_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Property rows of the batch files named ``lote_*_d0??.xlsx``."""
    return quality.file_glob_selection(read_table(spark, data_dir, PROPERTIES), PROPERTIES,
                                       "lote_*_d0??.xlsx")


# Keyed pairing -------------------------------------------------------------

def keyed_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units with the rights over the same unit."""
    props, owners, _ = _prepared(spark, data_dir)
    return keyed.keyed_ownership(props, owners)


def keyed_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbilled units with their rights, written and read back."""
    props, owners, roll = _prepared(spark, data_dir)
    return _write_one(spark, "keyed_reconcile", "report", keyed.keyed_reconcile(props, owners, roll))


def keyed_unbilled_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per parcel counts of the keyed unbilled report."""
    props, owners, roll = _prepared(spark, data_dir)
    return keyed.keyed_unbilled_counts(keyed.keyed_reconcile(props, owners, roll))


def unified_postcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postcodes both registers agree on."""
    return keyed.unified_postcode(*_tables(spark, data_dir, PROPERTIES, OWNERS))


def first_groups_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """All prepared property rows of the three smallest parcels."""
    props = prep.prepare_properties(read_table(spark, data_dir, PROPERTIES))
    return first_groups(props, "id_parcela", 3)


def owner_groups_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """All prepared owner rows of the three smallest parcels."""
    return first_groups(prep.prepare_owners(read_table(spark, data_dir, OWNERS)), "id_parcela", 3)


def roll_groups_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """All prepared fee entries of the three smallest references."""
    return first_groups(prep.prepare_roll(read_table(spark, data_dir, ROLL)), "id_fullref", 3)


# Streets -------------------------------------------------------------------

def street_name_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best master street per spelling; writes the master and audit folders."""
    props, streets_raw = _tables(spark, data_dir, PROPERTIES, STREETS)
    run = RunWriter(spark, job_dir(spark, "street_name_normalization"))
    # Scoring candidates again for the second output costs less than writing them all out once.
    out = run.write_all({"master": streets.street_name_master(props),
                         "audit": streets.street_match_audit(props, streets_raw),
                         "normalization": streets.street_name_normalization(props, streets_raw)})
    run.commit()
    return out["normalization"]


def street_name_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master spelling per cleaned street name, written and read back."""
    return _write_one(spark, "street_name_master", "master",
                      streets.street_name_master(read_table(spark, data_dir, PROPERTIES)))


def street_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review-band candidates, written and read back."""
    return _write_one(spark, "street_match_audit", "audit",
                      streets.street_match_audit(*_tables(spark, data_dir, PROPERTIES, STREETS)))


def street_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best master street per register spelling by a trained match probability.

    The candidate table and the fitted model are kept in the job's folder.
    """
    props, streets_raw = _tables(spark, data_dir, PROPERTIES, STREETS)
    return street_model.fit_and_match(spark, props, streets_raw, job_dir(spark, "street_match_model")).matches


def streets_not_in_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register street codes the master lacks."""
    return streets.streets_not_in_master(*_tables(spark, data_dir, PROPERTIES, STREETS))


def unbilled_by_street(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and unbilled units per master street."""
    return streets.unbilled_by_street(*_tables(spark, data_dir, PROPERTIES, ROLL, STREETS))


def property_standard_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard address line per property row."""
    return streets.property_standard_address(*_tables(spark, data_dir, PROPERTIES, STREETS))


# History -------------------------------------------------------------------

SNAPSHOT = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _before_and_since(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    since = F.coalesce(F.col("loaded_at") >= F.lit(SNAPSHOT), F.lit(False))
    return raw.where(~since), raw.where(since)


def property_register_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The property register of the earlier deliveries with those since the snapshot date merged into it."""
    table = job_dir(spark, "property_register_upsert")
    for delivered in _before_and_since(read_table(spark, data_dir, PROPERTIES)):
        register = history.merge_register(spark, delivered, table)
    return register


def roll_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active roll entries, one per reference, after merging the deliveries since the snapshot date into the roll."""
    table = job_dir(spark, "roll_current_state")
    for delivered in _before_and_since(read_table(spark, data_dir, ROLL)):
        roll = history.merge_roll(spark, delivered, table)
    return roll


def register_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units added or re-addressed since 2026-01-01 (UTC)."""
    return history.register_snapshot_diff(read_table(spark, data_dir, PROPERTIES), SNAPSHOT)


# Exports -------------------------------------------------------------------

def staged_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared properties staged as text and read back."""
    path = job_dir(spark, "staged_reload") + "/bienes"
    stage_as_text(prep.prepare_properties(read_table(spark, data_dir, PROPERTIES)), path)
    return reload_staged(spark, path, ("src_row", "miembro"))


def sorted_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report written sorted, read back with each row's position."""
    report = rec.reconcile(*_raw(spark, data_dir)).report
    return exports.sorted_report_export(spark, report, job_dir(spark, "sorted_report_export") + "/union")


def report_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report written as delimited text and read back."""
    report = rec.reconcile(*_raw(spark, data_dir)).report
    return exports.report_csv_export(spark, report, job_dir(spark, "report_csv_export"))


# Streams -------------------------------------------------------------------

def extract_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Property extract files landed from a stream, each row once."""
    work = job_dir(spark, "extract_stream_ingest")
    ingest.run_ingest(spark, f"{data_dir}/{PROPERTIES}.parquet", work)
    return ingest.read_landing(spark, work)


def roll_stream_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fee entries from a stream matched against the prepared register."""
    work = job_dir(spark, "roll_stream_matching")
    props = prep.prepare_properties(read_table(spark, data_dir, PROPERTIES))
    stream = ingest.file_stream(spark, f"{data_dir}/{ROLL}.parquet", matching.ROLL_SCHEMA)
    return matching.run_matching(spark, stream, props, work)


def roll_entries_by_load_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts of fee entries from a stream, late files included."""
    work = job_dir(spark, "roll_entries_by_load_day")
    stream = ingest.file_stream(spark, f"{data_dir}/{ROLL}.parquet", matching.ROLL_SCHEMA)
    return daily.run_daily(spark, stream, work)


def billing_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The billing status of every reference, from streams of properties and fee entries."""
    paths = [f"{data_dir}/{name}.parquet" for name in (PROPERTIES, ROLL)]
    return status.status_of_tables(spark, *paths, job_dir(spark, "billing_status_stream"))


# Workbooks and builders ----------------------------------------------------

def workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the delivered unit listings, one workbook each, as text with its file and sheet row."""
    books = read_table(spark, data_dir, WORKBOOKS).select(F.col("src_file").alias("path"), "content")
    return workbook_rows(books, LISTING)


def workbook_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reconciliation report written as workbooks and read back as text."""
    report = rec.reconcile(*_raw(spark, data_dir)).report
    folder = job_dir(spark, "workbook_export") + "/union"
    write_workbooks(report, folder)
    return read_workbooks(spark, folder, report.columns, clean=False)


# The example spec's builder: street names normalised per municipality.
STREET_BUILDER = {
    "using": "normalize_names",
    "apply": "frame",
    "params": {"cols": ["nombre_bien"], "key_cols": ["num_municipio_bien"], "prob_auto": 0.97,
               "prob_review": 0.90},
}


def run_job_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registers' own job spec, from both tables to the delimited file of units with their holders."""
    spec = register_spec(data_dir, job_dir(spark, "run_job_spec"))
    return job_spec.run_job_spec(spark, spec, read_table(spark, data_dir, STREETS))


def frame_builder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared properties (with their municipality) after the spec's street-name builder."""
    mapping = (*PROPERTY_MAP, ("dom_codmun", "num_municipio_bien"))
    props = prep.prepare_table(read_table(spark, data_dir, PROPERTIES), mapping, "id_parcela",
                               what="property extract")
    return builders.apply_builder(props, STREET_BUILDER, master=read_table(spark, data_dir, STREETS))
