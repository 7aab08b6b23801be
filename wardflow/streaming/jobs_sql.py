"""DuckDB statements stating the final results of the streaming jobs over whole tables."""

STAGING_TABLES = (("stg_patients", "raw_patients"), ("stg_encounters", "raw_encounters"),
                  ("stg_prescriptions", "raw_prescriptions"), ("stg_lab_results", "raw_lab_results"),
                  ("stg_vital_signs", "raw_vital_signs"))

STAGING_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, CAST(count(DISTINCT _cdc_sequence) AS BIGINT) AS row_count FROM {log} "
    f"WHERE _cdc_operation IN ('INSERT', 'UPDATE')"
    for table, log in STAGING_TABLES)

STREAM_ED_CENSUS_SQL = """
SELECT date_trunc('hour', encounter_date) AS hour_start, CAST(count(*) AS BIGINT) AS ed_visits,
  CAST(count(DISTINCT patient_id) AS BIGINT) AS unique_patients,
  CAST(avg(date_diff('minute', encounter_date, discharge_date)) AS DOUBLE) AS avg_length_of_stay_minutes
FROM curated_encounters WHERE encounter_type = 'EMERGENCY'
GROUP BY 1
"""

STREAM_CRITICAL_ALERTS_SQL = """
SELECT l.lab_result_id, l.patient_id, p.first_name || ' ' || p.last_name AS patient_name, p.phone, l.test_name,
  l.result_value, l.result_unit, l.reference_range, l.test_date, 'CRITICAL' AS alert_level
FROM (SELECT DISTINCT * FROM curated_lab_results WHERE abnormal_flag = 'CRITICAL') l
  JOIN curated_patients p ON p.patient_id = l.patient_id
"""

DASHBOARD_CACHE_SQL = """
SELECT p.patient_id, CAST(count(DISTINCT e.encounter_id) AS BIGINT) AS encounter_count
FROM curated_patients p LEFT JOIN curated_encounters e ON e.patient_id = p.patient_id
GROUP BY p.patient_id
"""
