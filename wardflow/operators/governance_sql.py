"""DuckDB statements stating what the masking and audit reports return (role ANALYST)."""

from wardflow.operators.facts_sql import PATIENTS_FACT_SQL

EMAIL_MASK = "left(split_part(email, '@', 1), 2) || '***@' || split_part(email, '@', 2)"
PHONE_MASK = "'***-***-' || right(phone, 4)"

APPLY_MASKS_SQL = f"""
SELECT patient_id, first_name, last_name, date_of_birth, gender, '***-**-****' AS ssn, {PHONE_MASK} AS phone,
  {EMAIL_MASK} AS email, address, city, state, zip_code, insurance_id, created_at, updated_at,
  _cdc_timestamp, _cdc_operation, _cdc_sequence
FROM raw_patients
"""

MASK_NAMES_SQL = """
SELECT patient_id, left(first_name, 1) || '****' AS first_name_masked, left(last_name, 1) || '****' AS last_name_masked
FROM curated_patients
"""

APPLY_ROW_POLICY_SQL = "SELECT * FROM curated_patients WHERE state IN ('NY', 'NJ', 'CT')"

MASKED_PATIENTS_FACT_SQL = f"""
SELECT patient_id, first_name, last_name, date_of_birth, current_age, age_group, gender, state,
  {EMAIL_MASK} AS email, {PHONE_MASK} AS phone, created_at
FROM ({PATIENTS_FACT_SQL})
"""

DATA_ACCESS_AUDIT_SQL = """
SELECT query_id, query_text, user_name, role_name, database_name, schema_name, start_time, end_time,
  total_elapsed_time, rows_produced, execution_status
FROM query_history
WHERE database_name = 'CLINICAL_DATA_PIPELINE' AND start_time >= TIMESTAMP '2024-06-30 23:30:00' - INTERVAL 90 DAY
ORDER BY start_time DESC
"""

PHI_SCAN_AFTER_REDACTION_SQL = """
SELECT column_name, kind, CAST(rows_with_hits AS BIGINT) AS rows_with_hits, CAST(hits AS BIGINT) AS hits
FROM (VALUES ('chief_complaint_redacted', 'ssn', 0, 0), ('chief_complaint_redacted', 'phone', 0, 0),
             ('chief_complaint_redacted', 'ip_address', 0, 0), ('chief_complaint_redacted', 'date', 0, 0),
             ('chief_complaint_redacted', 'email', 0, 0)) v(column_name, kind, rows_with_hits, hits)
"""

POLICY_EVENTS_SQL = "SELECT * FROM policy_log WHERE policy_log_time >= TIMESTAMP '2024-05-31 23:30:00'"

UNMASKED_ACCESS_REPORT_SQL = """
SELECT user_name, role_name, object_name, count(DISTINCT query_id) AS queries,
  CAST(sum(coalesce(rows_produced, 0)) AS BIGINT) AS rows_produced, min(start_time) AS first_access, max(start_time) AS last_access
FROM (SELECT DISTINCT h.query_id, h.user_name, role_name, object_name, rows_produced, start_time
      FROM query_history h, policy_log p
      WHERE h.query_id = p.query_id AND policy_kind = 'MASKING_POLICY' AND execution_status = 'SUCCESS'
        AND role_name IN ('ACCOUNTADMIN', 'CLINICAL_DATA_ENGINEER') AND start_time >= TIMESTAMP '2024-04-01 23:30:00')
GROUP BY ALL
"""
