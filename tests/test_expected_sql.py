"""Every query with expected-result SQL returns exactly the SQL's rows (order ignored).

Runs over the smallest tables and over the odd tables, which carry NULLs,
repeated rows, repeated keys and out-of-order versions.
"""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from helpers import assert_same, rows_of, sql_rows

from vaxflow.functions.sql import render
from vaxflow.plans import refresh
from vaxflow.operators import (analytics, changes, clusters, forecast, lookups, merge, reports, text, validate,
                               views)
from vaxflow.sources.parquet import load_tables

AS_OF = dt.date(2025, 12, 1)
KNOWN_AT = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)

CASES = {
    "vaccination_history": (lambda t: reports.vaccination_history(t, AS_OF),
                            reports.VACCINATION_HISTORY_SQL, {"as_of": AS_OF}),
    "patient_vaccination_history": (lambda t: reports.patient_vaccination_history(t, 7, AS_OF),
                                    reports.PATIENT_VACCINATION_HISTORY_SQL, {"as_of": AS_OF, "patient_id": 7}),
    "avg_vaccinations_by_sex": (lambda t: reports.avg_vaccinations_by_sex(t, AS_OF),
                                reports.AVG_VACCINATIONS_BY_SEX_SQL, {"as_of": AS_OF}),
    "adverse_vaccine_types": (reports.adverse_vaccine_types, reports.ADVERSE_VACCINE_TYPES_SQL, {}),
    "busiest_center": (lambda t: reports.busiest_center(t, AS_OF), reports.BUSIEST_CENTER_SQL, {"as_of": AS_OF}),
    "top_centers": (lambda t: reports.top_centers(t, AS_OF, 7), reports.TOP_CENTERS_SQL, {"as_of": AS_OF, "k": 7}),
    "upcoming_appointments": (lambda t: reports.upcoming_appointments(t, AS_OF),
                              reports.UPCOMING_APPOINTMENTS_SQL, {"as_of": AS_OF}),
    "patient_contact_info": (views.patient_contact_info, views.PATIENT_CONTACT_INFO_SQL, {}),
    "batch_appointments": (views.batch_appointments, views.BATCH_APPOINTMENTS_SQL, {}),
    "remaining_vials": (views.remaining_vials, views.REMAINING_VIALS_SQL, {}),
    "validate_row_rules": (lambda t: validate.validate_row_rules(t, AS_OF),
                           validate.VALIDATE_ROW_RULES_SQL, {"as_of": AS_OF}),
    "check_primary_key": (validate.check_primary_key, validate.CHECK_PRIMARY_KEY_SQL, {}),
    "check_prefix_key": (validate.check_prefix_key, validate.CHECK_PREFIX_KEY_SQL, {}),
    "check_foreign_keys": (validate.check_foreign_keys, validate.CHECK_FOREIGN_KEYS_SQL, {}),
    "check_vial_reuse": (validate.check_vial_reuse, validate.CHECK_VIAL_REUSE_SQL, {}),
    "integrity_report": (lambda t: validate.integrity_report(t, AS_OF), validate.INTEGRITY_REPORT_SQL,
                         {"as_of": AS_OF}),
    "find_patients": (lookups.find_patients, lookups.FIND_PATIENTS_ALL_SQL, {}),
    "patient_demographics": (lookups.patient_demographics, lookups.PATIENT_DEMOGRAPHICS_CITY_SEX_SQL, {}),
    "batch_recall_contacts": (lookups.batch_recall_contacts, lookups.BATCH_RECALL_CONTACTS_ALL_SQL, {}),
    "batch_distribution": (lookups.batch_distribution, lookups.BATCH_DISTRIBUTION_ALL_SQL, {}),
    "shared_phone_numbers": (lookups.shared_phone_numbers, lookups.SHARED_PHONE_NUMBERS_SQL, {}),
    "adverse_rate_by_vaccine_type": (lambda t: analytics.adverse_rate_by_vaccine_type(t, AS_OF),
                                     analytics.ADVERSE_RATE_BY_VACCINE_TYPE_SQL, {"as_of": AS_OF}),
    "dose_schedule_gaps": (lambda t: analytics.dose_schedule_gaps(t, AS_OF), analytics.DOSE_SCHEDULE_GAPS_SQL, {"as_of": AS_OF}),
    "adverse_rate_by_age_sex": (lambda t: analytics.adverse_rate_by_age_sex(t, AS_OF),
                                analytics.ADVERSE_RATE_BY_AGE_SEX_SQL, {"as_of": AS_OF}),
    "coverage_by_city_season": (lambda t: analytics.coverage_by_city_season(t, AS_OF),
                                analytics.COVERAGE_BY_CITY_SEASON_SQL, {"as_of": AS_OF}),
    "center_monthly_usage": (lambda t: analytics.center_monthly_usage(t, AS_OF),
                             analytics.CENTER_MONTHLY_USAGE_SQL, {"as_of": AS_OF}),
    "provider_monthly_workload": (lambda t: analytics.provider_monthly_workload(t, AS_OF),
                                  analytics.PROVIDER_MONTHLY_WORKLOAD_SQL, {"as_of": AS_OF}),
    "center_staff_roster": (lambda t: analytics.center_staff_roster(t, AS_OF),
                            analytics.CENTER_STAFF_ROSTER_SQL, {"as_of": AS_OF}),
    "repeat_doses_within_season": (lambda t: analytics.repeat_doses_within_season(t, AS_OF),
                                   analytics.REPEAT_DOSES_WITHIN_SEASON_SQL, {"as_of": AS_OF}),
    "season_reminder_list": (lambda t: analytics.season_reminder_list(t, AS_OF),
                             analytics.SEASON_REMINDER_LIST_SQL, {"as_of": AS_OF}),
    "patient_vaccination_summary": (lambda t: analytics.patient_vaccination_summary(t, AS_OF),
                                    analytics.PATIENT_VACCINATION_SUMMARY_SQL, {"as_of": AS_OF}),
    "formulation_allergen_exposure": (lambda t: analytics.formulation_allergen_exposure(t, AS_OF),
                                      analytics.FORMULATION_ALLERGEN_EXPOSURE_SQL, {"as_of": AS_OF}),
    "stock_by_vaccine_type": (analytics.stock_by_vaccine_type, analytics.STOCK_BY_VACCINE_TYPE_SQL, {}),
    "batch_adverse_signal": (lambda t: analytics.batch_adverse_signal(t, AS_OF),
                             analytics.BATCH_ADVERSE_SIGNAL_SQL, {"as_of": AS_OF}),
    "provider_site_mismatches": (lambda t: analytics.provider_site_mismatches(t, AS_OF),
                                 analytics.PROVIDER_SITE_MISMATCHES_SQL, {"as_of": AS_OF}),
    "appointments_as_known_at": (lambda t: analytics.appointments_as_known_at(t, KNOWN_AT),
                                 analytics.APPOINTMENTS_AS_KNOWN_AT_SQL, {"known_at": KNOWN_AT}),
    "delete_patients_cascade": (lambda t: changes.delete_patients_cascade(t, [3, 5, 7]).changes,
                                changes.DELETE_PATIENTS_CASCADE_SQL, {"ids": [3, 5, 7]}),
    "delete_providers_cascade": (lambda t: changes.delete_providers_cascade(t, [2, 3]).changes,
                                 changes.DELETE_PROVIDERS_CASCADE_SQL, {"ids": [2, 3]}),
    "delete_centers_cascade": (lambda t: changes.delete_centers_cascade(t, [17, 18]).changes,
                               changes.DELETE_CENTERS_CASCADE_SQL, {"ids": [17, 18]}),
    "delete_batches_cascade": (lambda t: changes.delete_batches_cascade(t, [3, 4, 5]).changes,
                               changes.DELETE_BATCHES_CASCADE_SQL, {"ids": [3, 4, 5]}),
    "delete_formulations_cascade": (lambda t: changes.delete_formulations_cascade(t, ["tiv-sd"]).changes,
                                    changes.DELETE_FORMULATIONS_CASCADE_SQL, {"codes": ["tiv-sd"]}),
    "delete_vials_cascade": (lambda t: changes.delete_vials_cascade(t, changes.expired_vials(t, AS_OF)).changes,
                             changes.DELETE_VIALS_CASCADE_SQL,
                             {"vials": render(changes.EXPIRED_VIALS_SQL, cutoff=AS_OF.year - 1)}),
    "rekey_batches": (lambda t: changes.rekey_batches(t, {3: 900003, 4: 900004}).changes,
                      changes.REKEY_BATCHES_SQL, {"pairs": "(3, 900003), (4, 900004)"}),
    "rekey_patients": (lambda t: changes.rekey_patients(t, {3: 900003}).changes,
                       changes.REKEY_PATIENTS_SQL, {"pairs": "(3, 900003)"}),
    "rekey_formulations": (lambda t: changes.rekey_formulations(t, {"adj4": "ADJ4-X"}).changes,
                           changes.REKEY_FORMULATIONS_SQL, {"pairs": "('adj4', 'ADJ4-X')"}),
    "rekey_shared_formulation": (lambda t: changes.rekey_formulations(t, {"Qiv-Sd": "QIVSD"}).changes,
                                 changes.REKEY_FORMULATIONS_SQL, {"pairs": "('Qiv-Sd', 'QIVSD')"}),
    "rekey_vials": (lambda t: changes.rekey_vials(t, {1: 2, 2: 1, 3: 900003, 4: 4, 10 ** 9: 5}).changes,
                    changes.REKEY_VIALS_SQL, {"pairs": "(1, 2), (2, 1), (3, 900003), (4, 4), (1000000000, 5)"}),
    "refresh_dataset": (lambda t: refresh.refresh_dataset(t, tempfile.mkdtemp(prefix="run-refresh-"), AS_OF),
                        refresh.REFRESH_COUNTS_SQL, {"as_of": AS_OF}),
    "appointment_demand_forecast": (lambda t: forecast.appointment_demand_forecast(t, AS_OF, 28),
                                    forecast.APPOINTMENT_DEMAND_FORECAST_SQL, {"as_of": AS_OF, "horizon": 28}),
    "vial_stock_outlook": (lambda t: forecast.vial_stock_outlook(t, AS_OF, 28, 56), forecast.VIAL_STOCK_OUTLOOK_SQL,
                           {"as_of": AS_OF, "horizon": 28, "share_days": 56,
                            "forecast": render(forecast.APPOINTMENT_DEMAND_FORECAST_SQL, as_of=AS_OF, horizon=28)}),
    "adverse_text_categories": (text.adverse_text_categories, text.ADVERSE_TEXT_CATEGORIES_SQL, {}),
    "patient_identity_clusters": (clusters.patient_identity_clusters, clusters.PATIENT_IDENTITY_CLUSTERS_SQL, {}),
    "rekey_centers": (lambda t: changes.rekey_centers(t, {17: 900017, 18: 900018}).changes,
                      changes.REKEY_CENTERS_SQL, {"pairs": "(17, 900017), (18, 900018)"}),
    "rekey_providers": (lambda t: changes.rekey_providers(t, {2: 900002}).changes,
                        changes.REKEY_PROVIDERS_SQL, {"pairs": "(2, 900002)"}),
    "upsert_patients": (lambda t: merge.upsert_patients(t, AS_OF).merged, merge.UPSERT_PATIENTS_SQL,
                        {"as_of": AS_OF}),
}


@pytest.mark.parametrize("name", list(CASES))
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_query_matches_reference_sql(spark, request, name, folder):
    base = request.getfixturevalue(folder)
    build, sql, params = CASES[name]
    got = rows_of(build(load_tables(spark, base)))
    assert_same(got, sql_rows(base, render(sql, **params)))


def test_sorted_reports_keep_their_order(spark, small):
    t = load_tables(spark, small)
    hist = reports.vaccination_history(t, AS_OF).collect()
    keys = [(r.PatientId, -r.VaccinationDate.toordinal()) for r in hist]
    assert keys == sorted(keys)
    avg = [r.AverageVaccinations for r in reports.avg_vaccinations_by_sex(t, AS_OF).collect()]
    assert avg == sorted(avg, reverse=True)
    ids = [r.BatchId for r in views.remaining_vials(t).collect()]
    assert ids == sorted(ids)


@pytest.mark.parametrize("folder,patient", [("small", 148), ("odd", 1343)])
def test_report_export_matches_sql(spark, request, folder, patient, scratch_dir):
    from vaxflow.plans import export

    base = request.getfixturevalue(folder)
    got = rows_of(export.export_reports_json(load_tables(spark, base), scratch_dir + "/reports", AS_OF,
                                             patient, patient))
    sql = render(export.EXPORT_REPORTS_JSON_SQL,
                 history=render(reports.PATIENT_VACCINATION_HISTORY_SQL, as_of=AS_OF, patient_id=patient),
                 average=render(reports.AVG_VACCINATIONS_BY_SEX_SQL, as_of=AS_OF),
                 adverse=render(reports.ADVERSE_VACCINE_TYPES_SQL),
                 busiest=render(reports.BUSIEST_CENTER_SQL, as_of=AS_OF),
                 upcoming=render(reports.PATIENT_UPCOMING_APPOINTMENTS_SQL, as_of=AS_OF, patient_id=patient))
    expected = sql_rows(base, sql)
    assert_same(got, expected)
    assert any(r[0] == "upcoming" for r in expected)


def test_codes_that_differed_only_in_case_are_renamed_together(spark, small):
    t = load_tables(spark, small)
    renamed = changes.rekey_formulations(t, {"qiv-sd": "QIVSD"}).changes.where("table_name = 'formulations'")
    assert {r.old_value for r in renamed.collect()} == {"QIV-SD", "qiv-sd"}
    assert changes.rekey_formulations(t, {"qiv-sd": "adj4"}).refused
    assert changes.rekey_vials(t, {1: 2}).refused and not changes.rekey_vials(t, {1: 2, 2: 1}).refused
