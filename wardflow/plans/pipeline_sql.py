"""DuckDB statements stating what the fact-rebuild jobs report (nothing consumed yet)."""

from wardflow.operators.changes_sql import current_state_of

FACT_LOGS = (("patients_fact", "raw_patients"), ("encounters_fact", "raw_encounters"),
             ("prescriptions_fact", "raw_prescriptions"), ("lab_results_fact", "raw_lab_results"),
             ("vital_signs_fact", "raw_vital_signs"))

FACT_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{fact}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {current_state_of(log)}"
    for fact, log in FACT_LOGS)

RELOAD_FACTS_SQL = " UNION ALL ".join(
    f"SELECT '{fact}' AS table_name, CAST((SELECT count(DISTINCT _cdc_sequence) FROM {log}) AS BIGINT) AS pending, "
    f"CAST(count(*) AS BIGINT) AS row_count FROM {current_state_of(log)}"
    for fact, log in FACT_LOGS)
