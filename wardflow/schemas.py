"""Declared schemas of the change logs, the curated layer and the usage tables.

``ts`` columns are ``timestamp_ntz``: wall-clock times without a zone.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T


_SIMPLE = {
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "array<string>": T.ArrayType(T.StringType()),
}


def _type(name: str) -> T.DataType:
    if name.startswith("decimal("):
        precision, scale = name[len("decimal("):-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _SIMPLE[name]


def _parse(ddl: str) -> T.StructType:
    """Schema from ``name type, ...`` text; every column is nullable."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", ddl):
        name, _, typ = part.strip().partition(" ")
        fields.append(T.StructField(name, _type(typ.strip() or "string"), True))
    return T.StructType(fields)


CDC_COLUMNS = "created_at timestamp_ntz, updated_at timestamp_ntz, _cdc_timestamp timestamp_ntz, _cdc_operation string, _cdc_sequence bigint"
CDC_META = ("_cdc_timestamp", "_cdc_operation", "_cdc_sequence")

RAW_PATIENTS = _parse(
    "patient_id string, first_name string, last_name string, date_of_birth date, gender string, "
    "ssn string, phone string, email string, address string, city string, state string, "
    "zip_code string, insurance_id string, " + CDC_COLUMNS
)
RAW_ENCOUNTERS = _parse(
    "encounter_id string, patient_id string, encounter_type string, encounter_date timestamp_ntz, "
    "facility_id string, provider_id string, primary_diagnosis_code string, "
    "secondary_diagnosis_codes array<string>, encounter_status string, admission_date timestamp_ntz, "
    "discharge_date timestamp_ntz, total_charges decimal(18,2), " + CDC_COLUMNS
)
RAW_PRESCRIPTIONS = _parse(
    "prescription_id string, patient_id string, encounter_id string, medication_name string, "
    "medication_code string, dosage string, frequency string, start_date date, end_date date, "
    "prescribing_provider_id string, pharmacy_id string, refills_remaining int, status string, "
    + CDC_COLUMNS
)
RAW_LAB_RESULTS = _parse(
    "lab_result_id string, patient_id string, encounter_id string, test_name string, test_code string, "
    "result_value string, result_unit string, reference_range string, abnormal_flag string, "
    "result_date timestamp_ntz, ordering_provider_id string, lab_facility_id string, " + CDC_COLUMNS
)
RAW_VITAL_SIGNS = _parse(
    "vital_sign_id string, patient_id string, encounter_id string, measurement_date timestamp_ntz, "
    "blood_pressure_systolic int, blood_pressure_diastolic int, heart_rate int, temperature decimal(4,1), "
    "respiratory_rate int, oxygen_saturation decimal(5,2), weight_kg decimal(6,2), height_cm decimal(6,2), "
    "bmi decimal(5,2), " + CDC_COLUMNS
)

CURATED_PATIENTS = _parse(
    "patient_id string, first_name string, last_name string, date_of_birth date, gender string, "
    "ssn string, email string, phone string, address string, city string, state string, zip_code string, "
    "created_at timestamp_ntz, updated_at timestamp_ntz, deleted_at timestamp_ntz"
)
CURATED_ENCOUNTERS = _parse(
    "encounter_id string, patient_id string, encounter_type string, encounter_date timestamp_ntz, "
    "provider_id string, facility_id string, chief_complaint string, diagnosis_code string, "
    "diagnosis_description string, discharge_date timestamp_ntz, status string, "
    "created_at timestamp_ntz, updated_at timestamp_ntz, deleted_at timestamp_ntz"
)
CURATED_LAB_RESULTS = _parse(
    "lab_result_id string, encounter_id string, patient_id string, test_code string, test_name string, "
    "result_value string, result_unit string, reference_range string, abnormal_flag string, "
    "test_date timestamp_ntz, result_date timestamp_ntz, provider_id string, "
    "created_at timestamp_ntz, updated_at timestamp_ntz, deleted_at timestamp_ntz"
)

METERING = _parse(
    "start_time timestamp_ntz, warehouse_name string, warehouse_size string, state string, "
    "credits_used decimal(38,4), credits_used_compute decimal(38,4), "
    "credits_used_cloud_services decimal(38,4), bytes_scanned bigint"
)
QUERY_HISTORY = _parse(
    "query_id string, query_text string, query_type string, user_name string, role_name string, "
    "database_name string, schema_name string, warehouse_name string, warehouse_size string, "
    "start_time timestamp_ntz, end_time timestamp_ntz, total_elapsed_time bigint, bytes_scanned bigint, "
    "rows_produced bigint, credits_used_cloud_services decimal(38,4), execution_status string"
)
QUERY_LOG = _parse(
    "query_name string, query_id string, execution_time_ms double, row_count bigint, "
    "timestamp timestamp_ntz, success boolean, error string, load_id bigint"
)
MONTHLY_BUDGET = _parse(
    "budget_month date, warehouse_name string, monthly_budget_usd decimal(10,2), alert_threshold_pct decimal(5,2)"
)
CLINICAL_NOTES = _parse(
    "note_id string, encounter_id string, patient_id string, note_type string, note_time timestamp_ntz, note_text string"
)

POLICY_LOG = _parse(
    "policy_name string, policy_kind string, object_name string, object_domain string, query_id string, "
    "user_name string, policy_log_time timestamp_ntz"
)
REFRESH_LOG = _parse(
    "schema_name string, name string, target_lag string, warehouse_name string, refresh_mode string, "
    "data_timestamp timestamp_ntz, last_refresh_time timestamp_ntz, next_refresh_time timestamp_ntz"
)
CATALOG_ENTRIES = _parse(
    "entry_kind string, object_database string, object_schema string, object_name string, column_name string, "
    "ordinal_position int, tag_name string, tag_value string, created timestamp_ntz, deleted timestamp_ntz"
)
EVENTS = _parse("event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string")

COST_BASELINE = _parse(
    "warehouse_name string, avg_daily_credits decimal(10,4), stddev_daily_credits decimal(10,4), "
    "avg_daily_cost_usd decimal(10,2), baseline_calculated_at timestamp_ntz"
)
COST_ALERT_LOG = _parse(
    "alert_id string, alert_timestamp timestamp_ntz, alert_type string, alert_message string, "
    "anomaly_count int, acknowledged boolean, acknowledged_by string, acknowledged_at timestamp_ntz"
)
ACCESS_LOG = _parse(
    "log_id bigint, event_timestamp timestamp_ntz, user_name string, role_name string, query_id string, "
    "query_text string, database_name string, schema_name string, object_name string, object_type string, "
    "rows_accessed bigint, execution_status string, error_message string"
)
REDACTION_ACCESS = _parse(
    "access_timestamp timestamp_ntz, user_name string, role_name string, query_text string, "
    "query_id string, view_accessed string"
)

#: Declared schema of every table by name.
TABLES = {
    "raw_patients": RAW_PATIENTS,
    "raw_encounters": RAW_ENCOUNTERS,
    "raw_prescriptions": RAW_PRESCRIPTIONS,
    "raw_lab_results": RAW_LAB_RESULTS,
    "raw_vital_signs": RAW_VITAL_SIGNS,
    "curated_patients": CURATED_PATIENTS,
    "curated_encounters": CURATED_ENCOUNTERS,
    "curated_lab_results": CURATED_LAB_RESULTS,
    "clinical_notes": CLINICAL_NOTES,
    "metering": METERING,
    "query_history": QUERY_HISTORY,
    "query_log": QUERY_LOG,
    "monthly_budget": MONTHLY_BUDGET,
    "policy_log": POLICY_LOG,
    "refresh_log": REFRESH_LOG,
    "catalog_entries": CATALOG_ENTRIES,
    "events": EVENTS,
}

#: Key column of each change log.
LOG_KEYS = {
    "raw_patients": "patient_id",
    "raw_encounters": "encounter_id",
    "raw_prescriptions": "prescription_id",
    "raw_lab_results": "lab_result_id",
    "raw_vital_signs": "vital_sign_id",
}
CHANGE_LOGS = tuple(LOG_KEYS)


def entity_columns(log_name: str) -> list[str]:
    """Columns of a change log without the change-data metadata."""
    return [f.name for f in TABLES[log_name].fields if f.name not in CDC_META]
