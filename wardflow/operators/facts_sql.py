"""DuckDB statements stating what the fact tables and patient reports return.

They join first and count distinct keys afterwards, so they check the
pre-aggregated plans instead of repeating them.
"""

from wardflow.operators.changes_sql import current_state_of
from wardflow.operators.staging_sql import BP_STATUS, TEMP_STATUS, VITALS

AS_OF = "TIMESTAMP '2024-06-30 23:30:00'"
YEAR = 2024

AGE = f"CAST({YEAR} - year(date_of_birth) AS INTEGER)"
AGE_GROUP = f"CASE WHEN {AGE} < 18 THEN 'Pediatric' WHEN {AGE} <= 64 THEN 'Adult' ELSE 'Senior' END"

PATIENTS_FACT_SQL = (
    f"SELECT patient_id, upper(trim(first_name)) AS first_name, upper(trim(last_name)) AS last_name, "
    f"date_of_birth, {AGE} AS current_age, {AGE_GROUP} AS age_group, upper(gender) AS gender, "
    f"upper(state) AS state, lower(trim(email)) AS email, phone, {AS_OF} AS created_at "
    f"FROM {current_state_of('raw_patients')}"
)

ENCOUNTERS_FACT_SQL = (
    "SELECT encounter_id, patient_id, encounter_type, encounter_date, "
    "CAST(year(encounter_date) AS INTEGER) AS encounter_year, CAST(quarter(encounter_date) AS INTEGER) AS encounter_quarter, "
    "CAST(month(encounter_date) AS INTEGER) AS encounter_month, CAST(dayofweek(encounter_date) AS INTEGER) AS encounter_day_of_week, "
    "facility_id, provider_id, primary_diagnosis_code, encounter_status, admission_date, discharge_date, "
    "CAST(date_diff('day', admission_date, discharge_date) AS INTEGER) AS length_of_stay_days, total_charges, "
    f"{AS_OF} AS created_at FROM {current_state_of('raw_encounters')}"
)

PRESCRIPTIONS_FACT_SQL = (
    "SELECT prescription_id, patient_id, encounter_id, upper(trim(medication_name)) AS medication_name, "
    "medication_code, dosage, frequency, start_date, end_date, "
    "CAST(end_date - start_date AS INTEGER) AS treatment_duration_days, prescribing_provider_id, pharmacy_id, "
    f"refills_remaining, status, {AS_OF} AS created_at FROM {current_state_of('raw_prescriptions')}"
)

LAB_RESULTS_FACT_SQL = (
    "SELECT lab_result_id, patient_id, encounter_id, upper(trim(test_name)) AS test_name, test_code, "
    "result_value, result_unit, reference_range, abnormal_flag, "
    "coalesce(abnormal_flag IN ('H', 'L', 'A'), false) AS is_abnormal, result_date, "
    "CAST(year(result_date) AS INTEGER) AS result_year, CAST(quarter(result_date) AS INTEGER) AS result_quarter, "
    f"ordering_provider_id, lab_facility_id, {AS_OF} AS created_at FROM {current_state_of('raw_lab_results')}"
)

BMI_CATEGORY = (
    "CASE WHEN bmi IS NULL THEN NULL WHEN bmi < 18.5 THEN 'Underweight' WHEN bmi < 25 THEN 'Normal' "
    "WHEN bmi < 30 THEN 'Overweight' ELSE 'Obese' END"
)

VITAL_SIGNS_FACT_SQL = (
    f"SELECT {VITALS}, {BP_STATUS} AS bp_status, {TEMP_STATUS} AS temp_status, {BMI_CATEGORY} AS bmi_category, "
    f"{AS_OF} AS created_at FROM {current_state_of('raw_vital_signs')}"
)

PATIENT_360_SQL = f"""
WITH p AS ({PATIENTS_FACT_SQL}),
e AS (SELECT * FROM {current_state_of('raw_encounters')}),
rx AS (SELECT * FROM {current_state_of('raw_prescriptions')}),
l AS (SELECT * FROM {current_state_of('raw_lab_results')}),
v AS (SELECT patient_id, avg(bmi) AS avg_bmi, avg(blood_pressure_systolic) AS avg_systolic_bp,
        avg(blood_pressure_diastolic) AS avg_diastolic_bp FROM {current_state_of('raw_vital_signs')} GROUP BY 1),
ec AS (SELECT patient_id, count(*) AS n, count(*) FILTER (WHERE encounter_date >= DATE '2023-06-30') AS last_year,
        max(encounter_date) AS last_date, sum(total_charges) AS charges FROM e GROUP BY 1),
rc AS (SELECT patient_id, count(DISTINCT prescription_id) AS n FROM rx GROUP BY 1),
lc AS (SELECT patient_id, count(DISTINCT lab_result_id) AS n,
        count(DISTINCT lab_result_id) FILTER (WHERE abnormal_flag IN ('H', 'L', 'A')) AS abnormal FROM l GROUP BY 1)
SELECT p.patient_id, p.first_name, p.last_name, p.current_age, p.age_group, p.gender, p.state,
  CAST(coalesce(ec.n, 0) AS BIGINT) AS total_encounters, CAST(coalesce(ec.last_year, 0) AS BIGINT) AS encounters_last_year,
  ec.last_date AS last_encounter_date, CAST(ec.charges AS DECIMAL(28,2)) AS lifetime_total_charges,
  CAST(coalesce(rc.n, 0) AS BIGINT) AS total_prescriptions, CAST(coalesce(lc.n, 0) AS BIGINT) AS total_lab_tests,
  CAST(coalesce(lc.abnormal, 0) AS BIGINT) AS abnormal_lab_tests,
  CAST(v.avg_bmi AS DOUBLE) AS avg_bmi, CAST(v.avg_systolic_bp AS DOUBLE) AS avg_systolic_bp,
  CAST(v.avg_diastolic_bp AS DOUBLE) AS avg_diastolic_bp
FROM p LEFT JOIN ec USING (patient_id) LEFT JOIN rc USING (patient_id) LEFT JOIN lc USING (patient_id)
  LEFT JOIN v USING (patient_id)
"""

HIGH_RISK_PATIENTS_SQL = f"""
SELECT *, concat_ws(', ',
    CASE WHEN abnormal_lab_tests >= 5 THEN 'Multiple abnormal lab results' END,
    CASE WHEN avg_systolic_bp > 140 THEN 'High systolic pressure' END,
    CASE WHEN avg_diastolic_bp > 90 THEN 'High diastolic pressure' END,
    CASE WHEN avg_bmi > 30 THEN 'High BMI' END) AS risk_factor
FROM ({PATIENT_360_SQL})
WHERE abnormal_lab_tests >= 5 OR avg_systolic_bp > 140 OR avg_diastolic_bp > 90 OR avg_bmi > 30
"""

MONTHLY_ENCOUNTER_METRICS_SQL = f"""
SELECT encounter_year, encounter_quarter, encounter_month, encounter_type,
  CAST(count(*) AS BIGINT) AS total_encounters, CAST(count(DISTINCT patient_id) AS BIGINT) AS unique_patients,
  CAST(avg(length_of_stay_days) AS DOUBLE) AS avg_length_of_stay,
  CAST(sum(total_charges) AS DECIMAL(28,2)) AS total_charges,
  CAST(avg(total_charges) AS DOUBLE) AS avg_charges_per_encounter
FROM ({ENCOUNTERS_FACT_SQL})
GROUP BY 1, 2, 3, 4
ORDER BY 1 DESC, 2 DESC, 3 DESC, 4
"""

TOP_MEDICATIONS_SQL = f"""
SELECT medication_name, medication_code, CAST(count(DISTINCT patient_id) AS BIGINT) AS unique_patients,
  CAST(count(*) AS BIGINT) AS total_prescriptions, CAST(avg(treatment_duration_days) AS DOUBLE) AS avg_treatment_days
FROM ({PRESCRIPTIONS_FACT_SQL}) WHERE status = 'ACTIVE'
GROUP BY 1, 2
ORDER BY total_prescriptions DESC, medication_name ASC NULLS LAST, medication_code ASC NULLS LAST
LIMIT 100
"""

ROW_COUNT_TABLES = (
    "raw_patients", "raw_encounters", "raw_prescriptions", "raw_lab_results", "raw_vital_signs",
    "curated_patients", "curated_encounters", "curated_lab_results", "metering", "query_history",
    "query_log", "monthly_budget",
)

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}" for t in ROW_COUNT_TABLES)

MONTHLY_VITAL_STATUS_SQL = f"""
SELECT CAST(year(measurement_date) AS INTEGER) AS measurement_year, CAST(month(measurement_date) AS INTEGER) AS measurement_month,
  bp_status, temp_status, CAST(count(*) AS BIGINT) AS measurements, CAST(count(DISTINCT patient_id) AS BIGINT) AS patients
FROM ({VITAL_SIGNS_FACT_SQL})
GROUP BY 1, 2, 3, 4
"""
