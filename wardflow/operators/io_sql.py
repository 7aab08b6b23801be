"""DuckDB statements stating what the scan, export and write jobs read back."""

from wardflow.operators.facts_sql import ENCOUNTERS_FACT_SQL

READ_TABLE_SQL = "SELECT * FROM raw_encounters"
EXPORT_CSV_SQL = "SELECT * FROM query_log"
EXPORT_PARQUET_SQL = "SELECT * FROM curated_encounters"
REPLACE_TABLE_SQL = "SELECT * FROM curated_patients WHERE deleted_at IS NULL"
WRITE_CLUSTERED_SQL = ENCOUNTERS_FACT_SQL
PREVIEW_SQL = "SELECT * FROM curated_patients ORDER BY patient_id LIMIT 5"

DATASET_SUMMARY_SQL = """
WITH c AS (SELECT (SELECT count(*) FROM curated_patients) AS p, (SELECT count(*) FROM curated_encounters) AS e,
                  (SELECT count(*) FROM curated_lab_results) AS l)
SELECT CAST(p AS BIGINT) AS patients, CAST(e AS BIGINT) AS encounters, CAST(l AS BIGINT) AS lab_results,
  e / p AS encounters_per_patient, l / e AS labs_per_encounter
FROM c
"""

NO_DIFFERENCES_SQL = """
SELECT CAST(NULL AS VARCHAR) AS patient_id, CAST(NULL AS VARCHAR) AS status, CAST(NULL AS VARCHAR) AS changed_columns
WHERE false
"""
