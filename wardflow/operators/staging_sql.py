"""DuckDB statements stating what the staging operators return."""

AS_OF = "TIMESTAMP '2024-06-30 23:30:00'"
_TAIL = f"{AS_OF} AS processed_timestamp, _cdc_timestamp, _cdc_operation, _cdc_sequence"


def _upserts(log: str) -> str:
    return f"(SELECT DISTINCT * FROM {log} WHERE _cdc_operation IN ('INSERT', 'UPDATE'))"


STAGE_PATIENTS_SQL = (
    "SELECT patient_id, upper(trim(first_name)) AS first_name, upper(trim(last_name)) AS last_name, "
    "date_of_birth, upper(gender) AS gender, '***-**-' || right(ssn, 4) AS ssn_masked, phone, "
    "lower(trim(email)) AS email, address, city, upper(state) AS state, zip_code, insurance_id, "
    + _TAIL + " FROM " + _upserts("raw_patients")
)

STAGE_ENCOUNTERS_SQL = (
    "SELECT encounter_id, patient_id, encounter_type, encounter_date, facility_id, provider_id, "
    "primary_diagnosis_code, secondary_diagnosis_codes, encounter_status, admission_date, discharge_date, "
    "total_charges, CAST(date_diff('day', admission_date, discharge_date) AS INTEGER) AS length_of_stay_days, "
    + _TAIL + " FROM " + _upserts("raw_encounters")
)

STAGE_PRESCRIPTIONS_SQL = (
    "SELECT prescription_id, patient_id, encounter_id, upper(trim(medication_name)) AS medication_name, "
    "medication_code, dosage, frequency, start_date, end_date, "
    "CAST(end_date - start_date AS INTEGER) AS treatment_duration_days, prescribing_provider_id, pharmacy_id, "
    "refills_remaining, status, " + _TAIL + " FROM " + _upserts("raw_prescriptions")
)

STAGE_LAB_RESULTS_SQL = (
    "SELECT lab_result_id, patient_id, encounter_id, upper(trim(test_name)) AS test_name, test_code, "
    "result_value, result_unit, reference_range, abnormal_flag, result_date, ordering_provider_id, "
    "lab_facility_id, coalesce(abnormal_flag IN ('H', 'L', 'A'), false) AS is_abnormal, "
    + _TAIL + " FROM " + _upserts("raw_lab_results")
)

BP_STATUS = (
    "CASE WHEN blood_pressure_systolic >= 140 OR blood_pressure_diastolic >= 90 THEN 'HYPERTENSIVE' "
    "WHEN blood_pressure_systolic < 90 OR blood_pressure_diastolic < 60 THEN 'HYPOTENSIVE' ELSE 'NORMAL' END"
)
TEMP_STATUS = "CASE WHEN temperature > 38.0 THEN 'FEVER' WHEN temperature < 36.0 THEN 'HYPOTHERMIA' ELSE 'NORMAL' END"
VITALS = (
    "vital_sign_id, patient_id, encounter_id, measurement_date, blood_pressure_systolic, "
    "blood_pressure_diastolic, heart_rate, temperature, respiratory_rate, oxygen_saturation, weight_kg, "
    "height_cm, bmi"
)

STAGE_VITAL_SIGNS_SQL = (
    f"SELECT {VITALS}, {BP_STATUS} AS bp_status, {TEMP_STATUS} AS temp_status, " + _TAIL
    + " FROM " + _upserts("raw_vital_signs")
)
