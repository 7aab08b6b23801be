"""DuckDB statements stating what the de-identified research tables return.

They use the development secret and the reporting date 2024-06-30.
"""

from wardflow.config import DEVELOPMENT_SECRET

S = DEVELOPMENT_SECRET
AGE = "(2024 - year(date_of_birth))"

DEIDENTIFY_PATIENTS_SQL = f"""
WITH p AS (SELECT * FROM curated_patients WHERE deleted_at IS NULL)
SELECT sha256('{S}' || patient_id) AS patient_hash_id,
  CASE WHEN first_name IS NOT NULL THEN '[REDACTED]' END AS first_name_redacted,
  CASE WHEN last_name IS NOT NULL THEN '[REDACTED]' END AS last_name_redacted,
  CAST(CASE WHEN {AGE} < 90 THEN year(date_of_birth) END AS INTEGER) AS birth_year,
  CASE WHEN {AGE} >= 90 THEN '90+' ELSE CAST({AGE} AS VARCHAR) END AS age_group,
  gender, '***-**-****' AS ssn_redacted,
  CASE WHEN email IS NOT NULL THEN '[REDACTED]' END AS email_redacted,
  CASE WHEN phone IS NOT NULL THEN '[REDACTED]' END AS phone_redacted,
  '*** REDACTED ***' AS address_redacted, state, left(zip_code, 3) || '**' AS zip3,
  CAST(date_diff('day', min(created_at) OVER (), created_at) AS INTEGER) AS days_since_cohort_start,
  CAST(date_diff('day', min(updated_at) OVER (), updated_at) AS INTEGER) AS days_since_last_update
FROM p
"""

DEIDENTIFY_LABS_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM curated_lab_results WHERE deleted_at IS NULL)
SELECT sha256('{S}' || lab_result_id) AS lab_result_hash_id, sha256('{S}' || encounter_id) AS encounter_hash_id,
  sha256('{S}' || patient_id) AS patient_hash_id, test_code, test_name, result_value, result_unit,
  reference_range, abnormal_flag,
  CAST(date_diff('day', min(test_date) OVER (), test_date) AS INTEGER) AS days_since_cohort_start,
  CAST(date_diff('day', test_date, result_date) AS INTEGER) AS days_to_result,
  sha256('{S}' || provider_id) AS provider_hash_id
FROM l
"""

_ENCOUNTER_DAYS = f"""
SELECT sha256('{S}' || patient_id) AS patient_hash_id,
  CAST(date_diff('day', min(encounter_date) OVER (), encounter_date) AS INTEGER) AS d
FROM curated_encounters WHERE deleted_at IS NULL
"""

RESEARCH_COHORT_SQL = f"""
WITH dp AS ({DEIDENTIFY_PATIENTS_SQL}),
de AS ({_ENCOUNTER_DAYS}),
dl AS ({DEIDENTIFY_LABS_SQL}),
e AS (SELECT patient_hash_id, count(*) AS n, min(d) AS first_day, max(d) AS last_day FROM de GROUP BY 1),
l AS (SELECT patient_hash_id, count(*) AS n FROM dl GROUP BY 1)
SELECT dp.patient_hash_id, dp.birth_year, dp.age_group, dp.gender, dp.state, dp.zip3,
  CAST(coalesce(e.n, 0) AS BIGINT) AS total_encounters, CAST(coalesce(l.n, 0) AS BIGINT) AS total_lab_tests,
  CAST(e.first_day AS INTEGER) AS first_encounter_day, CAST(e.last_day AS INTEGER) AS last_encounter_day
FROM dp LEFT JOIN e USING (patient_hash_id) LEFT JOIN l USING (patient_hash_id)
"""

TRIAL_COHORT_SQL = f"""
WITH c AS ({RESEARCH_COHORT_SQL}),
b AS (SELECT *, CASE WHEN age_group = '90+' OR TRY_CAST(age_group AS INTEGER) >= 65 THEN '65+'
                     WHEN TRY_CAST(age_group AS INTEGER) >= 45 THEN '45-64' END AS band FROM c)
SELECT patient_hash_id, band AS age_group, gender, state, total_encounters, total_lab_tests,
  first_encounter_day, last_encounter_day
FROM b WHERE band IS NOT NULL AND total_encounters >= 5 AND state IN ('NY', 'NJ', 'CT')
ORDER BY total_lab_tests DESC, patient_hash_id
LIMIT 500
"""
