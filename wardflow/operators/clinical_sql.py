"""DuckDB statements stating what the clinical reports return.

All run at the default reporting time 2024-06-30 23:30:00 (today 2024-06-30)
over every patient.
"""

AS_OF = "TIMESTAMP '2024-06-30 23:30:00'"
TODAY = "DATE '2024-06-30'"
NAME = "p.first_name || ' ' || p.last_name"
AGE = "CAST(2024 - year(p.date_of_birth) AS INTEGER)"

RECENT_ENCOUNTERS_SQL = """
SELECT patient_id, encounter_id, encounter_type, encounter_date, chief_complaint, diagnosis_code,
  diagnosis_description, status
FROM (SELECT e.*, row_number() OVER (PARTITION BY e.patient_id ORDER BY e.encounter_date DESC, e.encounter_id) AS rn
      FROM curated_encounters e WHERE e.patient_id IN (SELECT patient_id FROM curated_patients))
WHERE rn <= 10
"""

RECENT_LABS_SQL = """
SELECT patient_id, lab_result_id, test_date, test_name, result_value, result_unit, reference_range, abnormal_flag,
  CASE abnormal_flag WHEN 'HIGH' THEN 'Above Normal' WHEN 'LOW' THEN 'Below Normal'
    WHEN 'CRITICAL' THEN 'Critical' ELSE 'Normal' END AS result_status
FROM (SELECT l.*, row_number() OVER (PARTITION BY l.patient_id ORDER BY l.test_date DESC, l.lab_result_id) AS rn
      FROM (SELECT DISTINCT * FROM curated_lab_results) l
      WHERE l.patient_id IN (SELECT patient_id FROM curated_patients))
WHERE rn <= 20
"""

CRITICAL_LAB_ALERTS_SQL = f"""
SELECT p.patient_id, {NAME} AS patient_name, p.phone, l.lab_result_id, l.test_name, l.result_value, l.result_unit,
  l.reference_range, l.test_date, CAST(date_diff('hour', l.test_date, {AS_OF}) AS BIGINT) AS hours_ago,
  'CRITICAL' AS alert_level
FROM (SELECT DISTINCT * FROM curated_lab_results) l JOIN curated_patients p ON p.patient_id = l.patient_id
WHERE l.abnormal_flag = 'CRITICAL' AND l.test_date >= {AS_OF} - INTERVAL 24 HOUR
ORDER BY l.test_date DESC
"""

ED_CENSUS_SQL = f"""
SELECT date_trunc('hour', encounter_date) AS hour, CAST(count(*) AS BIGINT) AS ed_visits,
  CAST(count(DISTINCT patient_id) AS BIGINT) AS unique_patients,
  CAST(avg(date_diff('minute', encounter_date, discharge_date)) AS DOUBLE) AS avg_length_of_stay_minutes
FROM curated_encounters
WHERE encounter_type = 'EMERGENCY' AND encounter_date >= {AS_OF} - INTERVAL 1 DAY
GROUP BY 1
"""

PROVIDER_PERFORMANCE_SQL = f"""
SELECT provider_id, CAST(count(DISTINCT patient_id) AS BIGINT) AS unique_patients_seen,
  CAST(count(DISTINCT encounter_id) AS BIGINT) AS total_encounters,
  CAST(avg(date_diff('minute', encounter_date, discharge_date)) AS DOUBLE) AS avg_encounter_duration_min,
  CAST(count(DISTINCT CASE WHEN status = 'ADMITTED' THEN encounter_id END) AS BIGINT) AS admissions,
  CAST(count(DISTINCT CASE WHEN status = 'ADMITTED' THEN encounter_id END) * 100.0
       / count(DISTINCT encounter_id) AS DOUBLE) AS admission_rate_pct
FROM curated_encounters
WHERE encounter_date >= {TODAY} - INTERVAL 3 MONTH AND provider_id IS NOT NULL
GROUP BY provider_id
ORDER BY unique_patients_seen DESC, provider_id
LIMIT 50
"""

READMISSIONS_SQL = f"""
SELECT p.patient_id, {NAME} AS patient_name, {AGE} AS age, i.encounter_id AS initial_encounter_id,
  i.discharge_date AS initial_discharge, r.encounter_id AS readmit_encounter_id, r.encounter_date AS readmit_date,
  CAST(date_diff('day', i.discharge_date, r.encounter_date) AS INTEGER) AS days_to_readmit,
  i.diagnosis_code AS initial_diagnosis, r.diagnosis_code AS readmit_diagnosis
FROM curated_encounters i
  JOIN curated_encounters r ON r.patient_id = i.patient_id AND r.encounter_date > i.discharge_date
    AND date_diff('day', i.discharge_date, r.encounter_date) <= 30
  JOIN curated_patients p ON p.patient_id = i.patient_id
WHERE i.status = 'DISCHARGED' AND i.encounter_type IN ('INPATIENT', 'EMERGENCY')
  AND i.discharge_date >= {TODAY} - INTERVAL 6 MONTH
ORDER BY days_to_readmit
"""

LAB_TURNAROUND_SQL = f"""
WITH l AS (SELECT DISTINCT lab_result_id, test_name, date_diff('hour', test_date, result_date) AS hours
           FROM curated_lab_results
           WHERE test_date >= {TODAY} - INTERVAL 3 MONTH AND result_date IS NOT NULL)
SELECT test_name, CAST(count(*) AS BIGINT) AS test_count, CAST(avg(hours) AS DOUBLE) AS avg_turnaround_hours,
  CAST(quantile_cont(hours, 0.5) AS DOUBLE) AS median_turnaround_hours,
  CAST(quantile_cont(hours, 0.95) AS DOUBLE) AS p95_turnaround_hours,
  CAST(count(*) FILTER (WHERE hours > 24) AS BIGINT) AS delayed_count,
  CAST(count(*) FILTER (WHERE hours > 24) * 100.0 / count(*) AS DOUBLE) AS delayed_pct
FROM l GROUP BY test_name HAVING count(*) >= 100
ORDER BY avg_turnaround_hours DESC, test_name
LIMIT 20
"""

READMISSION_RATES_SQL = f"""
WITH idx AS (SELECT i.encounter_id, i.encounter_type, i.diagnosis_code FROM curated_encounters i
             WHERE i.status = 'DISCHARGED' AND i.encounter_type IN ('INPATIENT', 'EMERGENCY')
               AND i.discharge_date >= {TODAY} - INTERVAL 6 MONTH
               AND i.patient_id IN (SELECT patient_id FROM curated_patients)),
back AS (SELECT DISTINCT initial_encounter_id FROM ({READMISSIONS_SQL}))
SELECT encounter_type AS index_type, diagnosis_code AS index_diagnosis, CAST(count(*) AS BIGINT) AS index_stays,
  CAST(count(back.initial_encounter_id) AS BIGINT) AS readmitted_stays,
  CAST(count(back.initial_encounter_id) * 100.0 / count(*) AS DOUBLE) AS readmission_rate_pct
FROM idx LEFT JOIN back ON back.initial_encounter_id = idx.encounter_id
GROUP BY 1, 2
"""

ABNORMAL_LAB_RATES_SQL = f"""
WITH l AS (SELECT DISTINCT lab_result_id, test_code, abnormal_flag FROM curated_lab_results
           WHERE test_date >= {TODAY} - INTERVAL 3 MONTH)
SELECT test_code, CAST(count(*) AS BIGINT) AS results,
  CAST(count(*) FILTER (WHERE abnormal_flag IN ('HIGH', 'LOW', 'CRITICAL')) AS BIGINT) AS abnormal_results,
  CAST(count(*) FILTER (WHERE abnormal_flag = 'CRITICAL') AS BIGINT) AS critical_results,
  CAST(count(*) FILTER (WHERE abnormal_flag IN ('HIGH', 'LOW', 'CRITICAL')) * 100.0 / count(*) AS DOUBLE) AS abnormal_pct,
  CAST(count(*) FILTER (WHERE abnormal_flag = 'CRITICAL') * 100.0 / count(*) AS DOUBLE) AS critical_pct
FROM l GROUP BY test_code
"""

DAILY_BED_CENSUS_SQL = f"""
WITH stays AS (
  SELECT facility_id AS f, CAST(encounter_date AS DATE) AS begun, CAST(discharge_date AS DATE) AS ended
  FROM curated_encounters
  WHERE encounter_type = 'INPATIENT' AND deleted_at IS NULL AND (discharge_date IS NULL OR discharge_date >= encounter_date)
), days AS (
  SELECT f, CAST(unnest(generate_series(min(begun), {TODAY}, INTERVAL 1 DAY)) AS DATE) AS day FROM stays GROUP BY f
)
SELECT days.f AS facility_id, day AS census_date, count(*) FILTER (begun = day) AS admissions, count(*) FILTER (ended = day) AS discharges,
  count(*) FILTER (begun <= day AND (ended IS NULL OR ended > day)) AS occupied
FROM days JOIN stays ON stays.f IS NOT DISTINCT FROM days.f
GROUP BY ALL
"""
