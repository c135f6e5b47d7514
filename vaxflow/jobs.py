"""Runnable jobs: each takes a SparkSession and the folder holding the raw tables.

These are the entry points a scheduler or the command line calls. Parameters
have defaults so that every job can run unattended; ``as_of`` stands for
"today" and defaults to ``REPORTING_DATE``, the close of the data feed's
regular dosing period, so the bundled reports are reproducible. Pass another
date (or ``datetime.date.today()``) in production.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxflow.functions.current import current_appointments
from vaxflow.operators import (admission, analytics, approx, changes, clusters, doses, forecast, lookups, matching, merge,
                               reports, requests, risk, staffing, stock, text, validate, views)
from vaxflow.plans import export, refresh
from vaxflow.streaming import feed
from vaxflow.plans.output import fresh_output_dir, write_and_read
from vaxflow.plans.snapshot import publish_snapshot
from vaxflow.sources.parquet import Tables, load_tables

REPORTING_DATE = dt.date(2025, 12, 1)
HISTORY_PATIENT = 1
KNOWN_AT = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)
UPCOMING_PATIENT = 2
INACTIVE_SINCE = dt.date(2022, 12, 1)
RESEARCH_GROUP = 10


# ------------------------------------------------------------------ reports

def vaccination_history(spark: SparkSession, base: str, as_of=REPORTING_DATE) -> DataFrame:
    """Past doses of every patient with vaccine type and adverse effect, newest first per patient."""
    return reports.vaccination_history(load_tables(spark, base), as_of)


def patient_vaccination_history(spark: SparkSession, base: str, patient_id: int = HISTORY_PATIENT,
                                as_of=REPORTING_DATE) -> DataFrame:
    """One patient's past doses with vaccine type and adverse effect, newest first."""
    return reports.patient_vaccination_history(load_tables(spark, base), patient_id, as_of)


def avg_vaccinations_by_sex(spark: SparkSession, base: str, as_of=REPORTING_DATE) -> DataFrame:
    """Average past doses per vaccinated patient by sex, highest first."""
    return reports.avg_vaccinations_by_sex(load_tables(spark, base), as_of)


def adverse_vaccine_types(spark: SparkSession, base: str) -> DataFrame:
    """Vaccine types (season year and formulation) with at least one adverse event."""
    return reports.adverse_vaccine_types(load_tables(spark, base))


def busiest_center(spark: SparkSession, base: str, as_of=REPORTING_DATE) -> DataFrame:
    """The center with the most past appointments."""
    return reports.busiest_center(load_tables(spark, base), as_of)


def top_centers(spark: SparkSession, base: str, as_of=REPORTING_DATE, k: int = 10) -> DataFrame:
    """The k centers with the most past appointments, ranked, with their counts."""
    return reports.top_centers(load_tables(spark, base), as_of, k)


def upcoming_appointments(spark: SparkSession, base: str, as_of=REPORTING_DATE) -> DataFrame:
    """Every patient's future appointments with provider, center and days remaining."""
    return reports.upcoming_appointments(load_tables(spark, base), as_of)


def patient_upcoming_appointments(spark: SparkSession, base: str, patient_id: int = UPCOMING_PATIENT,
                                  as_of=REPORTING_DATE) -> DataFrame:
    """One patient's future appointments with provider, center and days remaining."""
    return reports.patient_upcoming_appointments(load_tables(spark, base), patient_id, as_of)


# -------------------------------------------------------------------- views

def patient_contact_info(spark: SparkSession, base: str) -> DataFrame:
    """Contact details of every patient, one row per phone number."""
    return views.patient_contact_info(load_tables(spark, base))


def batch_appointments(spark: SparkSession, base: str) -> DataFrame:
    """Every appointment under its batch with the batch's year and formulation, by batch."""
    return views.batch_appointments(load_tables(spark, base))


def remaining_vials(spark: SparkSession, base: str) -> DataFrame:
    """Per batch: vials in stock minus distinct vials its appointments name."""
    return views.remaining_vials(load_tables(spark, base))


# --------------------------------------------------------------- validation

def check_not_null(spark: SparkSession, base: str) -> DataFrame:
    """NULLs in the 23 required columns."""
    return validate.check_not_null(load_tables(spark, base))


def check_types(spark: SparkSession, base: str) -> DataFrame:
    """Over-long texts, impossible years and invalid times of day."""
    return validate.check_types(load_tables(spark, base))


def check_allergen(spark: SparkSession, base: str) -> DataFrame:
    """Formulations whose known-allergen text is empty."""
    return validate.check_allergen(load_tables(spark, base))


def check_zip_code(spark: SparkSession, base: str) -> DataFrame:
    """Patient and center zip codes that are not 5 digits with an optional 4-digit extension."""
    return validate.check_zip_code(load_tables(spark, base))


def check_email(spark: SparkSession, base: str, strict_email: bool = False) -> DataFrame:
    """Patient emails that do not match the email pattern (effective or strict form)."""
    return validate.check_email(load_tables(spark, base), strict_email)


def check_sex(spark: SparkSession, base: str) -> DataFrame:
    """Patient sex values outside Male, Female, Other and Prefer not to say."""
    return validate.check_sex(load_tables(spark, base))


def check_name(spark: SparkSession, base: str) -> DataFrame:
    """Patient and provider names that are not exactly two space-separated parts."""
    return validate.check_name(load_tables(spark, base))


def check_phone(spark: SparkSession, base: str) -> DataFrame:
    """Phone numbers that are not an optional plus and 10 to 15 digits."""
    return validate.check_phone(load_tables(spark, base))


def check_birth_date(spark: SparkSession, base: str, as_of=REPORTING_DATE) -> DataFrame:
    """Patients born after the reference date."""
    return validate.check_birth_date(load_tables(spark, base), as_of)


def check_primary_key(spark: SparkSession, base: str) -> DataFrame:
    """Rows whose primary key (text parts ignoring case) is shared with another row."""
    return validate.check_primary_key(load_tables(spark, base))


def check_prefix_key(spark: SparkSession, base: str) -> DataFrame:
    """Health records and schedules of one owner whose first 255 characters collide."""
    return validate.check_prefix_key(load_tables(spark, base))


def check_foreign_keys(spark: SparkSession, base: str) -> DataFrame:
    """References, over all 13 foreign keys, that name no parent row."""
    return validate.check_foreign_keys(load_tables(spark, base))


def check_vial_reuse(spark: SparkSession, base: str) -> DataFrame:
    """Appointments naming a (batch, vial) pair an earlier appointment holds."""
    return validate.check_vial_reuse(load_tables(spark, base))


def validate_row_rules(spark: SparkSession, base: str, as_of=REPORTING_DATE,
                       strict_email: bool = False) -> DataFrame:
    """Every per-row rule over every table, one row per violation."""
    return validate.validate_row_rules(load_tables(spark, base), as_of, strict_email)


def integrity_report(spark: SparkSession, base: str, as_of=REPORTING_DATE,
                     strict_email: bool = False) -> DataFrame:
    """Violation counts per table and rule over all row, key, reference and vial checks."""
    return validate.integrity_report(load_tables(spark, base), as_of, strict_email)


# ------------------------------------------------------------------ lookups

def find_patients(spark: SparkSession, base: str, city=None, email=None, zip_code=None, sex=None,
                  name=None) -> DataFrame:
    """Current patients matching any mix of city, email, zip code, sex and name (ignoring case)."""
    return lookups.find_patients(load_tables(spark, base), city, email, zip_code, sex, name)


def patient_demographics(spark: SparkSession, base: str, by=("City", "Sex")) -> DataFrame:
    """Patient counts by any combination of city, zip code and sex."""
    return lookups.patient_demographics(load_tables(spark, base), by)


def batch_recall_contacts(spark: SparkSession, base: str, batch_ids=None, out: str | None = None) -> DataFrame:
    """Recall list for ``batch_ids`` (every batch when None), written to ``out``."""
    df = lookups.batch_recall_contacts(load_tables(spark, base), batch_ids)
    return write_and_read(df, out or fresh_output_dir(spark, "batch_recall_contacts"))


def batch_distribution(spark: SparkSession, base: str, batch_ids=None) -> DataFrame:
    """Doses, patients and date range per batch and center."""
    return lookups.batch_distribution(load_tables(spark, base), batch_ids)


def shared_phone_numbers(spark: SparkSession, base: str) -> DataFrame:
    """Phone numbers stored for two or more patients."""
    return lookups.shared_phone_numbers(load_tables(spark, base))


# ---------------------------------------------------------------- analytics

def adverse_rate_by_vaccine_type(spark: SparkSession, base: str, as_of=REPORTING_DATE) -> DataFrame:
    """Past doses, adverse doses and their ratio per vaccine type."""
    return analytics.adverse_rate_by_vaccine_type(load_tables(spark, base), as_of)


def adverse_rate_by_age_sex(spark: SparkSession, base: str, as_of=REPORTING_DATE) -> DataFrame:
    """Adverse event rate per age band and sex."""
    return analytics.adverse_rate_by_age_sex(load_tables(spark, base), as_of)


def coverage_by_city_season(spark: SparkSession, base: str, as_of=REPORTING_DATE) -> DataFrame:
    """Share of a city's patients vaccinated in each flu season."""
    return analytics.coverage_by_city_season(load_tables(spark, base), as_of)


def center_monthly_usage(spark: SparkSession, base: str, as_of=REPORTING_DATE) -> DataFrame:
    """Past appointments, distinct patients and providers per center and month."""
    return analytics.center_monthly_usage(load_tables(spark, base), as_of)


def provider_monthly_workload(spark: SparkSession, base: str, as_of=REPORTING_DATE) -> DataFrame:
    """Past appointments and distinct centers per provider and month."""
    return analytics.provider_monthly_workload(load_tables(spark, base), as_of)


def center_staff_roster(spark: SparkSession, base: str, as_of=REPORTING_DATE) -> DataFrame:
    """Providers working at each center on the reference date."""
    return analytics.center_staff_roster(load_tables(spark, base), as_of)


def repeat_doses_within_season(spark: SparkSession, base: str, as_of=REPORTING_DATE) -> DataFrame:
    """Patients dosed more than once in a season, with the shortest gap."""
    return analytics.repeat_doses_within_season(load_tables(spark, base), as_of)


def dose_schedule_gaps(spark: SparkSession, base: str, as_of=REPORTING_DATE) -> DataFrame:
    """Bookings that passed without a vaccine, and the doses that made up for them."""
    return analytics.dose_schedule_gaps(load_tables(spark, base), as_of)


def season_reminder_list(spark: SparkSession, base: str, as_of=REPORTING_DATE, out: str | None = None) -> DataFrame:
    """Reminder contact list for the season of ``as_of``, written to ``out``."""
    df = analytics.season_reminder_list(load_tables(spark, base), as_of)
    return write_and_read(df, out or fresh_output_dir(spark, "season_reminder_list"))


def patient_vaccination_summary(spark: SparkSession, base: str, as_of=REPORTING_DATE) -> DataFrame:
    """Per patient: past doses, last dose, adverse events and next booking."""
    return analytics.patient_vaccination_summary(load_tables(spark, base), as_of)


def formulation_allergen_exposure(spark: SparkSession, base: str, as_of=REPORTING_DATE) -> DataFrame:
    """Patients dosed with a formulation that has a known allergen."""
    return analytics.formulation_allergen_exposure(load_tables(spark, base), as_of)


def stock_by_vaccine_type(spark: SparkSession, base: str) -> DataFrame:
    """Stocked, used and remaining vials per vaccine type."""
    return analytics.stock_by_vaccine_type(load_tables(spark, base))


def batch_adverse_signal(spark: SparkSession, base: str, as_of=REPORTING_DATE) -> DataFrame:
    """Batches whose adverse event rate stands out from their formulation's."""
    return analytics.batch_adverse_signal(load_tables(spark, base), as_of)


def provider_site_mismatches(spark: SparkSession, base: str, as_of=REPORTING_DATE) -> DataFrame:
    """Upcoming appointments booked with a provider who does not work at that center."""
    return analytics.provider_site_mismatches(load_tables(spark, base), as_of)


def appointments_as_known_at(spark: SparkSession, base: str, known_at=KNOWN_AT) -> DataFrame:
    """Each appointment as the feed knew it at a given moment."""
    return analytics.appointments_as_known_at(load_tables(spark, base), known_at)


# ---------------------------------------------------------- doses and stock

def build_dose_facts(spark: SparkSession, base: str, as_of=REPORTING_DATE, out: str | None = None) -> DataFrame:
    """Write one wide table of past doses to ``out``, in a folder for each season."""
    facts = doses.build_dose_facts(load_tables(spark, base), as_of)
    out = out or fresh_output_dir(spark, "build_dose_facts")
    facts.repartitionByRange("Season", "AppointmentId").write.partitionBy("Season").parquet(out)
    return spark.read.schema(facts.schema).parquet(out).select(facts.columns)


def research_extract(spark: SparkSession, base: str, as_of=REPORTING_DATE, k: int = RESEARCH_GROUP,
                     out: str | None = None) -> DataFrame:
    """Write de-identified past doses, each sharing age, sex and region with ``k`` patients or more."""
    extract = doses.research_extract(load_tables(spark, base), as_of, k)
    return write_and_read(extract, out or fresh_output_dir(spark, "research_extract"))


def allergy_screening(spark: SparkSession, base: str, as_of=REPORTING_DATE, allergens=doses.ALLERGENS) -> DataFrame:
    """Formulations that patients with upcoming appointments should not get."""
    return doses.allergy_screening(load_tables(spark, base), as_of, allergens)


def center_vial_stock(spark: SparkSession, base: str, as_of=REPORTING_DATE) -> DataFrame:
    """Vials held, used and remaining at each center by season and formulation."""
    return stock.center_vial_stock(load_tables(spark, base), as_of)


def allocate_vials(spark: SparkSession, base: str, as_of=REPORTING_DATE, out: str | None = None) -> DataFrame:
    """Give upcoming appointments a vial their center holds; publish the dataset with them under ``out``."""
    t = load_tables(spark, base)
    out = (out or fresh_output_dir(spark, "allocate_vials")).rstrip("/")
    given = write_and_read(stock.allocate_vials(t, as_of), out + "/allocation")
    new = given.where("HasVial").select("AppointmentId", F.col("VialId").alias("_vial"), F.col("BatchId").alias("_batch"))
    stored = current_appointments(t["appointments"])
    booked = (stored.join(new, "AppointmentId", "left")
              .withColumns({"VialId": F.coalesce("_vial", "VialId"), "BatchId": F.coalesce("_batch", "BatchId")})
              .select(stored.columns))
    publish_snapshot(spark, out, _complete(t, {"appointments": booked}))
    return given


def reassign_appointments(spark: SparkSession, base: str, as_of=REPORTING_DATE, out: str | None = None) -> DataFrame:
    """Find free staff for upcoming appointments without a provider; publish the dataset with them under ``out``."""
    t = load_tables(spark, base)
    out = (out or fresh_output_dir(spark, "reassign_appointments")).rstrip("/")
    found = write_and_read(staffing.reassign_appointments(t, as_of, out + "/steps"), out + "/assignment")
    stored = current_appointments(t["appointments"])
    new = found.where("NewProviderId is not null").select("AppointmentId", "NewProviderId")
    staffed = (stored.join(new, "AppointmentId", "left").withColumn("ProviderId", F.coalesce("NewProviderId", "ProviderId"))
               .select(stored.columns))
    publish_snapshot(spark, out, _complete(t, {"appointments": staffed}))
    return found


def plan_vial_moves(spark: SparkSession, base: str, as_of=REPORTING_DATE, out: str | None = None) -> DataFrame:
    """Write the list of unused vials to move to centers that lack them this season."""
    t = load_tables(spark, base)
    out = (out or fresh_output_dir(spark, "plan_vial_moves")).rstrip("/")
    places = write_and_read(stock.vial_places(t, as_of), out + "/places")
    given = write_and_read(stock.allocate_vials(t, as_of, places), out + "/allocation")
    return write_and_read(stock.plan_vial_moves(t, as_of, places, given), out + "/moves")


# ------------------------------------------------------------------- approx

def approx_distinct_patients_by_center(spark: SparkSession, base: str, as_of=REPORTING_DATE) -> DataFrame:
    """Estimated distinct patients per center (HyperLogLog++)."""
    return approx.approx_distinct_patients_by_center(load_tables(spark, base), as_of)


def approx_age_quantiles_by_sex(spark: SparkSession, base: str, as_of=REPORTING_DATE) -> DataFrame:
    """Approximate median and 90th percentile of age at vaccination, by sex."""
    return approx.approx_age_quantiles_by_sex(load_tables(spark, base), as_of)


def approx_top_adverse_effects(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The most frequent adverse effects with their counts."""
    return approx.approx_top_adverse_effects(load_tables(spark, base), k)


# ------------------------------------------------------------------ changes
# Parameters of the bundled runs: examples of the removals and renames a data
# team makes by hand.
DELETE_PATIENTS = (1, 2)
DELETE_PROVIDERS = (1,)
DELETE_CENTERS = (17,)
DELETE_BATCHES = (1, 2)
WITHDRAW_FORMULATIONS = ("QIV-SD",)
REKEY_BATCHES = {1: 1_000_001, 2: 1_000_002}
REKEY_PATIENTS = {1: 10_000_001, 2: 10_000_002}
REKEY_FORMULATIONS = {"MDQ4": "MDQ4-B"}
REKEY_CENTERS = {17: 100_017}
REKEY_PROVIDERS = {1: 100_001, 2: 100_002}
REKEY_VIALS = {1: 2, 2: 1, 3: 100_000_003}


def _complete(t: Tables, changed: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All tables of a dataset: the changed ones, and the others as they are."""
    return {table: t.stored(table) for table in t.names()} | changed


def _publish(t: Tables, cs: changes.ChangeSet, out: str | None, name: str) -> DataFrame:
    """Publish the whole dataset after the changes as a snapshot (unless refused); return the change list."""
    if cs.refused is None:
        publish_snapshot(t.spark, out or fresh_output_dir(t.spark, name), _complete(t, cs.tables))
    return cs.changes


def delete_patients_cascade(spark: SparkSession, base: str, patient_ids=DELETE_PATIENTS,
                            out: str | None = None) -> DataFrame:
    """Delete patients with their records and phones; clear PatientId on appointments."""
    t = load_tables(spark, base)
    cs = changes.delete_patients_cascade(t, patient_ids)
    return _publish(t, cs, out, "delete_patients_cascade")


def purge_inactive_patients(spark: SparkSession, base: str, cutoff=INACTIVE_SINCE, out: str | None = None) -> DataFrame:
    """Delete patients without activity since ``cutoff``; their appointments stay, without the patient.

    Publishes the whole dataset under ``out`` and returns the row counts of each table.
    """
    t = load_tables(spark, base)
    out = (out or fresh_output_dir(spark, "purge_inactive_patients")).rstrip("/")
    inactive = write_and_read(changes.inactive_patients(t, cutoff), out + "/inactive")
    cs = changes.delete_patients_cascade(t, inactive)
    snapshot = publish_snapshot(spark, out, {
        name: cs.tables[name] if name in cs.tables else t[name].distinct() for name in t.names()})
    done = cs.changes.groupBy("table_name").agg(F.count_if(F.col("action") == "deleted").alias("deleted"),
                                                F.count_if(F.col("action") == "cleared").alias("cleared"))
    after = reduce(DataFrame.unionByName, [
        spark.read.schema(t[name].schema).parquet(f"{snapshot}/{name}")
        .agg(F.lit(name).alias("table_name"), F.count("*").alias("RowsAfter")) for name in t.names()])
    counts = after.join(done, "table_name", "left").na.fill(0)
    return write_and_read(counts.select("table_name", (F.col("RowsAfter") + F.col("deleted")).alias("RowsBefore"),
                                        "RowsAfter", F.col("cleared").alias("RowsCleared")), out + "/counts")


def delete_providers_cascade(spark: SparkSession, base: str, provider_ids=DELETE_PROVIDERS,
                             out: str | None = None) -> DataFrame:
    """Delete providers with schedules and assignments; clear ProviderId on appointments."""
    t = load_tables(spark, base)
    cs = changes.delete_providers_cascade(t, provider_ids)
    return _publish(t, cs, out, "delete_providers_cascade")


def delete_centers_cascade(spark: SparkSession, base: str, center_ids=DELETE_CENTERS,
                           out: str | None = None) -> DataFrame:
    """Close centers with phones and assignments; clear CenterId on appointments."""
    t = load_tables(spark, base)
    cs = changes.delete_centers_cascade(t, center_ids)
    return _publish(t, cs, out, "delete_centers_cascade")


def delete_batches_cascade(spark: SparkSession, base: str, batch_ids=DELETE_BATCHES,
                           out: str | None = None) -> DataFrame:
    """Destroy batches and their vials; clear batch and vanished vials on appointments."""
    t = load_tables(spark, base)
    cs = changes.delete_batches_cascade(t, batch_ids)
    return _publish(t, cs, out, "delete_batches_cascade")


def delete_vials_cascade(spark: SparkSession, base: str, vials=None, as_of=REPORTING_DATE,
                         out: str | None = None) -> DataFrame:
    """Destroy vials (pairs or a DataFrame of VialId, BatchId); by default the expired stock."""
    t = load_tables(spark, base)
    cs = changes.delete_vials_cascade(t, vials if vials is not None else changes.expired_vials(t, as_of))
    return _publish(t, cs, out, "delete_vials_cascade")


def delete_formulations_cascade(spark: SparkSession, base: str, codes=WITHDRAW_FORMULATIONS,
                                out: str | None = None) -> DataFrame:
    """Withdraw formulations with their batches and vials."""
    t = load_tables(spark, base)
    cs = changes.delete_formulations_cascade(t, codes)
    return _publish(t, cs, out, "delete_formulations_cascade")


def rekey_batches(spark: SparkSession, base: str, mapping=None, out: str | None = None) -> DataFrame:
    """Change batch ids and carry them into vials and appointments."""
    t = load_tables(spark, base)
    cs = changes.rekey_batches(t, mapping or REKEY_BATCHES)
    return _publish(t, cs, out, "rekey_batches")


def rekey_patients(spark: SparkSession, base: str, mapping=None, out: str | None = None) -> DataFrame:
    """Change patient ids and carry them into records, phones and appointments."""
    t = load_tables(spark, base)
    cs = changes.rekey_patients(t, mapping or REKEY_PATIENTS)
    return _publish(t, cs, out, "rekey_patients")


def rekey_centers(spark: SparkSession, base: str, mapping=None, out: str | None = None) -> DataFrame:
    """Change center ids and carry them into phones, staff assignments and appointments."""
    t = load_tables(spark, base)
    cs = changes.rekey_centers(t, mapping or REKEY_CENTERS)
    return _publish(t, cs, out, "rekey_centers")


def rekey_providers(spark: SparkSession, base: str, mapping=None, out: str | None = None) -> DataFrame:
    """Change provider ids and carry them into schedules, staff assignments and appointments."""
    t = load_tables(spark, base)
    cs = changes.rekey_providers(t, mapping or REKEY_PROVIDERS)
    return _publish(t, cs, out, "rekey_providers")


def rekey_vials(spark: SparkSession, base: str, mapping=None, out: str | None = None) -> DataFrame:
    """Change vial ids in stock, on appointments and in the log of vial moves."""
    t = load_tables(spark, base)
    cs = changes.rekey_vials(t, mapping or REKEY_VIALS)
    return _publish(t, cs, out, "rekey_vials")


def rekey_formulations(spark: SparkSession, base: str, mapping=None, out: str | None = None) -> DataFrame:
    """Rename formulation codes in formulations and batches."""
    t = load_tables(spark, base)
    cs = changes.rekey_formulations(t, mapping or REKEY_FORMULATIONS)
    return _publish(t, cs, out, "rekey_formulations")


# -------------------------------------------------------- merges and plans

def upsert_patients(spark: SparkSession, base: str, as_of=REPORTING_DATE, out: str | None = None) -> DataFrame:
    """Merge patient versions; writes the merged table and the quarantine under ``out``."""
    m = merge.upsert_patients(load_tables(spark, base), as_of)
    out = (out or fresh_output_dir(spark, "upsert_patients")).rstrip("/")
    m.quarantine.write.parquet(out + "/quarantine")
    return write_and_read(m.merged, out + "/patients")


def upsert_appointments(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Merge the appointment feed in Seq order; writes the merged table and the quarantine."""
    m = merge.upsert_appointments(load_tables(spark, base))
    out = (out or fresh_output_dir(spark, "upsert_appointments")).rstrip("/")
    m.quarantine.write.parquet(out + "/quarantine")
    return write_and_read(m.merged, out + "/appointments")


def append_rows(spark: SparkSession, base: str, since=KNOWN_AT, as_of=REPORTING_DATE,
                out: str | None = None) -> DataFrame:
    """Insert the appointments delivered since a moment; says of each whether it was inserted.

    What arrived earlier counts as stored. The dataset with the inserted rows is published under
    ``out``, and refused rows are written to its ``quarantine`` folder with the rule they break.
    """
    t = load_tables(spark, base)
    arrivals = t["appointments"]
    stored = t.with_current(appointments=current_appointments(arrivals.where(F.col("RecordedAt") < F.lit(since))))
    new = arrivals.where(F.col("RecordedAt") >= F.lit(since)).distinct().withColumn("_seq", F.col("Seq"))
    done = admission.append_rows(stored, "appointments", new, as_of)
    out = (out or fresh_output_dir(spark, "append_rows")).rstrip("/")
    done.rejected.drop("_seq").write.parquet(out + "/quarantine")
    publish_snapshot(spark, out, _complete(t, {"appointments": done.table}))
    return (done.accepted.select("Seq", "AppointmentId", F.lit(True).alias("Inserted"))
            .unionByName(done.rejected.select("Seq", "AppointmentId", F.lit(False).alias("Inserted"))))


def update_rows(spark: SparkSession, base: str | Tables, requests_from: str | DataFrame, out: str | None = None) -> DataFrame:
    """Apply change requests to stored appointments in turn; says of each whether it was applied.

    ``requests_from`` is a table, or the path of one, as ``requests.apply_requests`` describes it. The
    dataset with the changed appointments is published under ``out``, and refused requests are written to its
    ``quarantine`` folder with the rule they break.
    """
    t = base if isinstance(base, Tables) else load_tables(spark, base)
    if not t.is_current("appointments"):
        t = t.with_current(appointments=current_appointments(t["appointments"]))
    wanted = spark.read.parquet(requests_from) if isinstance(requests_from, str) else requests_from
    done = requests.apply_requests(t, wanted)
    out = (out or fresh_output_dir(spark, "update_rows")).rstrip("/")
    done.refused.write.parquet(out + "/quarantine")
    publish_snapshot(spark, out, _complete(t, {"appointments": done.table}))
    return done.results


def refresh_dataset(spark: SparkSession, base: str, as_of=REPORTING_DATE, out: str | None = None) -> DataFrame:
    """Rebuild the clean dataset as a new snapshot under ``out``; row counts per table."""
    return refresh.refresh_dataset(load_tables(spark, base), out or fresh_output_dir(spark, "dataset"), as_of)


def export_reports_json(spark: SparkSession, base: str, as_of=REPORTING_DATE,
                        history_patient: int = HISTORY_PATIENT, upcoming_patient: int = UPCOMING_PATIENT,
                        out: str | None = None) -> DataFrame:
    """Run the five reports and write their rows as JSON lines with a manifest."""
    return export.export_reports_json(load_tables(spark, base), out or fresh_output_dir(spark, "reports"),
                                      as_of, history_patient, upcoming_patient)


def rebuild_and_report(spark: SparkSession, base: str, as_of=REPORTING_DATE,
                       history_patient: int = HISTORY_PATIENT, upcoming_patient: int = UPCOMING_PATIENT,
                       out: str | None = None) -> DataFrame:
    """Rebuild the clean dataset, then run the five reports over the accepted tables."""
    out = (out or fresh_output_dir(spark, "rebuild")).rstrip("/")
    rb = refresh.publish(spark, refresh.rebuild(load_tables(spark, base), out + "/dataset", as_of))
    accepted = refresh.register_views(spark, rb.accepted)
    lines, manifest = export.report_lines(accepted, as_of, history_patient, upcoming_patient)
    return export.write_reports(spark, lines, manifest, out + "/reports")


# ---------------------------------------------------------------- streaming
# Each stream keeps its target and checkpoint under ``out``; running the job
# again with the same ``out`` resumes from the checkpoint.

def _stream_dirs(spark: SparkSession, out: str | None, name: str) -> tuple[str, str]:
    out = (out or fresh_output_dir(spark, name)).rstrip("/")
    return out + "/target", out + "/_checkpoint"


def stream_ingest_appointments(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Stream the appointment feed into a table, each delivery once."""
    return feed.ingest_appointments(spark, base, *_stream_dirs(spark, out, "stream_ingest_appointments"))


def stream_appointment_current(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Stream the feed into the current row per appointment."""
    return feed.appointment_current(spark, base, *_stream_dirs(spark, out, "stream_appointment_current"))


def stream_patient_latest(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Stream patient versions into the latest registration per patient."""
    return feed.patient_latest(spark, base, *_stream_dirs(spark, out, "stream_patient_latest"))


def stream_adverse_events_daily(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Stream daily dose and adverse event counts over current appointments."""
    return feed.adverse_events_daily(spark, base, *_stream_dirs(spark, out, "stream_adverse_events_daily"))


def stream_arrivals_hourly(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Stream arrivals per hour and how many are late reports."""
    return feed.arrivals_hourly(spark, base, *_stream_dirs(spark, out, "stream_arrivals_hourly"))


def stream_vial_reuse_alerts(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Stream alerts for rows naming a vial another appointment named first."""
    return feed.vial_reuse_alerts(spark, base, *_stream_dirs(spark, out, "stream_vial_reuse_alerts"))


# ------------------------------------------------------- models and graphs

def match_patient_records(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of registrations that are more likely than not one person, with that probability."""
    return matching.match_patient_records(load_tables(spark, base)["patients"])


def patient_identity_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Patients linked through shared phones or emails, as clusters."""
    return clusters.patient_identity_clusters(load_tables(spark, base))


def adverse_text_categories(spark: SparkSession, base: str) -> DataFrame:
    """Free-text adverse effect reports sorted into standard categories."""
    return text.adverse_text_categories(load_tables(spark, base))


def adverse_event_risk_model(spark: SparkSession, base: str, as_of=REPORTING_DATE,
                             out: str | None = None) -> DataFrame:
    """Train on earlier doses, save the model under ``out``, score the latest season's doses."""
    model_dir = out or fresh_output_dir(spark, "adverse_event_risk_model")
    return risk.train_and_score(load_tables(spark, base), as_of, model_dir)


def vial_stock_outlook(spark: SparkSession, base: str, as_of=REPORTING_DATE, horizon_days: int = 28) -> DataFrame:
    """Remaining vials per formulation against expected doses in the coming weeks."""
    return forecast.vial_stock_outlook(load_tables(spark, base), as_of, horizon_days)


def appointment_demand_forecast(spark: SparkSession, base: str, as_of=REPORTING_DATE,
                                horizon_days: int = 28) -> DataFrame:
    """Daily appointment demand per center for the coming weeks."""
    return forecast.appointment_demand_forecast(load_tables(spark, base), as_of, horizon_days)
