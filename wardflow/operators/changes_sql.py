"""DuckDB statements stating what the change-log reports return.

Each constant is plain SQL over views named like the tables; reports run at
the default reporting time 2024-06-30 23:30:00 with nothing consumed yet.
"""

from wardflow.schemas import LOG_KEYS

LOGS = tuple(LOG_KEYS)


def current_state_of(log: str) -> str:
    """SQL for the current state of one change log."""
    key = LOG_KEYS[log]
    return (
        f"(SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY {key} "
        f"ORDER BY _cdc_sequence DESC) AS _rn FROM {log} "
        f"WHERE _cdc_operation IN ('INSERT', 'UPDATE', 'DELETE')) WHERE _rn = 1 AND _cdc_operation <> 'DELETE')"
    )


FILTER_UPSERTS_SQL = "SELECT * FROM raw_lab_results WHERE _cdc_operation IN ('INSERT', 'UPDATE')"

CURRENT_STATE_SQL = "SELECT * FROM " + current_state_of("raw_lab_results")

PENDING_CHANGES_SQL = (
    "WITH c AS ("
    + " UNION ALL ".join(
        f"SELECT '{log}' AS stream_name, CAST(count(DISTINCT _cdc_sequence) AS BIGINT) AS pending_changes FROM {log}"
        for log in LOGS)
    + ") SELECT * FROM c UNION ALL SELECT 'TOTAL', CAST(sum(pending_changes) AS BIGINT) FROM c"
)

STREAM_STATUS_SQL = " UNION ALL ".join(
    f"SELECT '{log}_stream' AS stream_name, '{log}' AS table_name, count(*) > 0 AS has_data, "
    f"CAST(NULL AS BOOLEAN) AS stale, CAST(NULL AS TIMESTAMP) AS stale_after FROM {log}"
    for log in LOGS)


def _validate(log: str) -> str:
    key = LOG_KEYS[log]
    orphans = "0" if log == "raw_patients" else (
        f"(SELECT count(*) FROM {log} x WHERE NOT EXISTS (SELECT 1 FROM raw_patients p WHERE p.patient_id = x.patient_id))")
    return (
        f"SELECT '{log}' AS table_name, CAST(count(*) AS BIGINT) AS rows_read, "
        f"CAST(count(DISTINCT _cdc_sequence) AS BIGINT) AS distinct_changes, "
        f"CAST(count(*) - count(DISTINCT _cdc_sequence) AS BIGINT) AS duplicate_copies, "
        f"CAST(count(*) FILTER (WHERE _cdc_operation IS NULL OR _cdc_operation NOT IN ('INSERT', 'UPDATE', 'DELETE')) AS BIGINT) AS bad_operation, "
        f"CAST({orphans} AS BIGINT) AS orphan_rows, "
        f"CAST((SELECT count(*) FROM (SELECT {key} FROM {log} GROUP BY {key} "
        f"HAVING bool_or(_cdc_operation IN ('INSERT', 'UPDATE', 'DELETE')) "
        f"AND NOT bool_or(coalesce(_cdc_operation = 'INSERT', false)))) AS BIGINT) AS keys_without_insert "
        f"FROM {log}")


VALIDATE_CHANGE_LOGS_SQL = " UNION ALL ".join(_validate(log) for log in LOGS)

REFRESH_STATUS_SQL = """
SELECT *, date_diff('minute', last_refresh_time, TIMESTAMP '2024-06-30 23:30:00') AS minutes_since_refresh,
  CASE WHEN minutes_since_refresh > 30 THEN 'STALE' ELSE 'FRESH' END AS status
FROM (SELECT DISTINCT * FROM refresh_log WHERE last_refresh_time <= TIMESTAMP '2024-06-30 23:30:00')
QUALIFY row_number() OVER (PARTITION BY schema_name, name ORDER BY last_refresh_time DESC) = 1
"""

PATIENT_HISTORY_SQL = """
WITH log AS (
  SELECT DISTINCT ON (patient_id, _cdc_sequence) patient_id, _cdc_sequence AS seq, _cdc_timestamp AS at, _cdc_operation = 'DELETE' AS gone,
    {'first_name': first_name, 'last_name': last_name, 'date_of_birth': date_of_birth, 'gender': gender, 'ssn': ssn, 'phone': phone,
     'email': email, 'address': address, 'city': city, 'state': state, 'zip_code': zip_code, 'insurance_id': insurance_id} AS v
  FROM raw_patients WHERE _cdc_operation IN ('INSERT', 'UPDATE', 'DELETE')
), opened AS (
  SELECT *, NOT gone AND (coalesce(lag(gone) OVER w, true) OR CAST(lag(v) OVER w AS VARCHAR) <> CAST(v AS VARCHAR)) AS opens
  FROM log WINDOW w AS (PARTITION BY patient_id ORDER BY seq)
), ended AS (
  SELECT o.*, (SELECT min(e.seq) FROM opened e WHERE e.patient_id = o.patient_id AND e.seq > o.seq AND (e.opens OR e.gone)) AS end_seq
  FROM opened o WHERE opens
)
SELECT o.patient_id, row_number() OVER (PARTITION BY o.patient_id ORDER BY o.seq) AS version, unnest(o.v), o.at AS valid_from,
  e.at AS valid_to, end_seq IS NULL AS is_current
FROM ended o LEFT JOIN log e ON e.patient_id = o.patient_id AND e.seq = o.end_seq
"""

TARGET_LAG_REPORT_SQL = """
WITH refreshes AS (
  SELECT DISTINCT ON (schema_name, name, last_refresh_time) schema_name, name, last_refresh_time AS begun,
    coalesce(data_timestamp, last_refresh_time) + try_cast(CASE WHEN regexp_matches(target_lag, '^[0-9]+ +(second|minute|hour|day)s?$', 'i')
      THEN target_lag END AS INTERVAL) AS due
  FROM refresh_log WHERE last_refresh_time <= TIMESTAMP '2024-06-30 23:30:00'
), periods AS (
  SELECT *, coalesce(lead(begun) OVER (PARTITION BY schema_name, name ORDER BY begun), TIMESTAMP '2024-06-30 23:30:00') AS ended FROM refreshes
), late AS (
  SELECT *, date_diff('microsecond', begun, ended) AS held,
    CASE WHEN due IS NULL THEN 0 ELSE greatest(date_diff('microsecond', greatest(begun, due), ended), 0) END AS over FROM periods
)
SELECT schema_name, name, count(*) AS refreshes, sum(held) / 1e6 AS observed_seconds, sum(over) / 1e6 AS late_seconds,
  count(*) FILTER (over > 0) AS late_refreshes, CASE WHEN sum(held) > 0 THEN sum(over) / sum(held) END AS late_share
FROM late GROUP BY ALL
"""
