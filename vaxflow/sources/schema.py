"""Declared schemas and integrity metadata of the twelve vaccination tables.

The raw tables arrive as Parquet with these columns. ``patients`` carries an
``UpdatedAt`` version stamp and ``appointments`` a feed ``Seq`` and
``RecordedAt``; the other tables have no versions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

L, S, D, I, TS = T.LongType(), T.StringType(), T.DateType(), T.IntegerType(), T.TimestampType()


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "formulations": _struct(("Formulation", S), ("KnownAllergen", S)),
    "batches": _struct(("BatchId", L), ("Year", I), ("Formulation", S)),
    "vaccines": _struct(("VialId", L), ("BatchId", L)),
    "patients": _struct(("PatientId", L), ("DateOfBirth", D), ("Sex", S), ("Ethnicity", S),
                        ("Name", S), ("Email", S), ("City", S), ("Street", S), ("ZipCode", S),
                        ("UpdatedAt", TS)),
    "ehr": _struct(("PatientId", L), ("HealthRecord", S)),
    "patient_phones": _struct(("PatientId", L), ("PhoneNumber", S)),
    "centers": _struct(("CenterId", L), ("CenterName", S), ("City", S), ("Street", S),
                       ("ZipCode", S)),
    "center_phones": _struct(("CenterId", L), ("PhoneNumber", S)),
    "providers": _struct(("ProviderId", L), ("JobTitle", S), ("Name", S)),
    "provider_schedules": _struct(("ProviderId", L), ("Schedule", S)),
    "works_at": _struct(("CenterId", L), ("ProviderId", L), ("StartDate", D)),
    "appointments": _struct(("AppointmentId", L), ("PatientId", L), ("Time", S), ("Date", D),
                            ("ProviderId", L), ("CenterId", L), ("VialId", L), ("BatchId", L),
                            ("AdverseEffectEvent", S), ("Seq", L), ("RecordedAt", TS)),
}

# Logs that jobs read beside the dataset; a rebuild or change doesn't republish them.
LOG_SCHEMAS: dict[str, T.StructType] = {
    "vial_transfers": _struct(("TransferId", L), ("VialId", L), ("BatchId", L), ("CenterId", L), ("MovedAt", TS)),
}

# Parents come before children: the order in which a rebuild decides tables.
TABLE_ORDER: list[str] = [
    "formulations", "centers", "center_phones", "providers", "provider_schedules", "works_at",
    "batches", "vaccines", "patients", "patient_phones", "ehr", "appointments",
]


@dataclass(frozen=True)
class ForeignKey:
    """A single-column reference from ``table.column`` to ``parent.parent_column``."""

    table: str
    column: str
    parent: str
    parent_column: str
    ignore_case: bool = False
    on_delete: str = "cascade"  # or "set_null"


@dataclass(frozen=True)
class TableSpec:
    name: str
    key: tuple[str, ...]
    required: tuple[str, ...]
    prefix_key: str | None = None  # text column keyed by its first 255 characters
    version_col: str | None = None  # versions of one key: highest value is current
    defaults: dict = field(default_factory=dict)


SPECS: dict[str, TableSpec] = {
    "formulations": TableSpec("formulations", ("Formulation",), ("Formulation", "KnownAllergen"),
                              defaults={"KnownAllergen": "None"}),
    "batches": TableSpec("batches", ("BatchId",), ("BatchId",)),
    "vaccines": TableSpec("vaccines", ("VialId", "BatchId"), ("VialId", "BatchId")),
    "patients": TableSpec("patients", ("PatientId",), ("PatientId", "Name"),
                          version_col="UpdatedAt"),
    "ehr": TableSpec("ehr", ("PatientId",), ("PatientId", "HealthRecord"),
                     prefix_key="HealthRecord"),
    "patient_phones": TableSpec("patient_phones", ("PatientId", "PhoneNumber"),
                                ("PatientId", "PhoneNumber")),
    "centers": TableSpec("centers", ("CenterId",), ("CenterId",)),
    "center_phones": TableSpec("center_phones", ("CenterId", "PhoneNumber"),
                               ("CenterId", "PhoneNumber")),
    "providers": TableSpec("providers", ("ProviderId",), ("ProviderId", "Name")),
    "provider_schedules": TableSpec("provider_schedules", ("ProviderId",),
                                    ("ProviderId", "Schedule"), prefix_key="Schedule"),
    "works_at": TableSpec("works_at", ("CenterId", "ProviderId"), ("CenterId", "ProviderId")),
    "appointments": TableSpec("appointments", ("AppointmentId",), ("AppointmentId", "Time", "Date"),
                              version_col="Seq", defaults={"AdverseEffectEvent": "None"}),
}

# The thirteen references of the schema.
FOREIGN_KEYS: list[ForeignKey] = [
    ForeignKey("batches", "Formulation", "formulations", "Formulation", ignore_case=True),
    ForeignKey("vaccines", "BatchId", "batches", "BatchId"),
    ForeignKey("ehr", "PatientId", "patients", "PatientId"),
    ForeignKey("patient_phones", "PatientId", "patients", "PatientId"),
    ForeignKey("center_phones", "CenterId", "centers", "CenterId"),
    ForeignKey("provider_schedules", "ProviderId", "providers", "ProviderId"),
    ForeignKey("works_at", "CenterId", "centers", "CenterId"),
    ForeignKey("works_at", "ProviderId", "providers", "ProviderId"),
    ForeignKey("appointments", "PatientId", "patients", "PatientId", on_delete="set_null"),
    ForeignKey("appointments", "ProviderId", "providers", "ProviderId", on_delete="set_null"),
    ForeignKey("appointments", "CenterId", "centers", "CenterId", on_delete="set_null"),
    ForeignKey("appointments", "VialId", "vaccines", "VialId", on_delete="set_null"),
    ForeignKey("appointments", "BatchId", "batches", "BatchId", on_delete="set_null"),
]

# The first column of each table, used as the row label in violation reports.
def first_column(table: str) -> str:
    return SCHEMAS[table].fields[0].name
