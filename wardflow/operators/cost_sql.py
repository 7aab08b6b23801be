"""DuckDB statements stating what the cost and usage reports return.

Reporting time 2024-06-30 23:30:00 (today 2024-06-30).
"""

AS_OF = "TIMESTAMP '2024-06-30 23:30:00'"
TODAY = "DATE '2024-06-30'"
GIB = "1073741824.0"

SIZE_FACTOR = (
    "CASE upper(replace(warehouse_size, '-', '')) WHEN 'XSMALL' THEN 1 WHEN 'SMALL' THEN 2 WHEN 'MEDIUM' THEN 4 "
    "WHEN 'LARGE' THEN 8 WHEN 'XLARGE' THEN 16 WHEN '2XLARGE' THEN 32 WHEN '3XLARGE' THEN 64 "
    "WHEN '4XLARGE' THEN 128 WHEN '5XLARGE' THEN 256 WHEN '6XLARGE' THEN 512 ELSE 0 END"
)

DAILY_COST_SUMMARY_SQL = f"""
SELECT CAST(start_time AS DATE) AS usage_date, warehouse_name, warehouse_size,
  CAST(sum(credits_used) AS DECIMAL(38,4)) AS total_credits_used,
  CAST(sum(credits_used_compute) AS DECIMAL(38,4)) AS compute_credits,
  CAST(sum(credits_used_cloud_services) AS DECIMAL(38,4)) AS cloud_service_credits,
  CAST(count(*) AS BIGINT) AS query_count,
  CAST(sum(bytes_scanned) AS DOUBLE) / {GIB} AS gb_scanned,
  CAST(sum(credits_used) * 2 AS DOUBLE) AS cost_usd,
  100.0::DOUBLE AS daily_budget_usd,
  CAST(sum(credits_used) * 2 AS DOUBLE) / 100.0 * 100 AS budget_utilization_pct
FROM metering WHERE start_time >= {TODAY} - INTERVAL 30 DAY
GROUP BY 1, 2, 3
ORDER BY usage_date DESC, compute_credits DESC NULLS FIRST
"""

COST_TODAY_SQL = f"""
WITH t AS (SELECT warehouse_name, warehouse_size, state, CAST(sum(credits_used) AS DECIMAL(38,4)) AS c
           FROM metering WHERE start_time >= {TODAY} GROUP BY 1, 2, 3)
SELECT warehouse_name, warehouse_size, state, c AS credits_used_today, CAST(c * 2 AS DOUBLE) AS cost_usd_today,
  100.0::DOUBLE AS daily_budget, CAST(c * 2 AS DOUBLE) / 100.0 * 100 AS budget_utilization_pct,
  CASE WHEN CAST(c * 2 AS DOUBLE) > 100 THEN 'OVER BUDGET' WHEN CAST(c * 2 AS DOUBLE) > 75 THEN 'WARNING: 75%+'
    WHEN CAST(c * 2 AS DOUBLE) > 50 THEN 'NORMAL: 50-75%' ELSE 'HEALTHY: <50%' END AS budget_status
FROM t
"""

EXPENSIVE_QUERIES_SQL = f"""
SELECT query_id, user_name, role_name, warehouse_name, query_type, start_time,
  total_elapsed_time / 1000.0 AS execution_seconds, CAST(bytes_scanned AS DOUBLE) / {GIB} AS gb_scanned,
  credits_used_cloud_services,
  CAST(total_elapsed_time AS DOUBLE) / 3600000.0 * {SIZE_FACTOR} * 2.0 AS estimated_cost_usd,
  left(query_text, 200) AS query_preview
FROM query_history
WHERE start_time >= {TODAY} - INTERVAL 7 DAY AND total_elapsed_time > 60000 AND warehouse_name IS NOT NULL
ORDER BY estimated_cost_usd DESC, query_id
LIMIT 100
"""

QUERY_COST_SQL = f"""
SELECT query_id, total_elapsed_time / 1000.0 AS execution_seconds, CAST(bytes_scanned AS DOUBLE) / {GIB} AS gb_scanned,
  rows_produced, CAST(total_elapsed_time AS DOUBLE) / 3600000.0 * {SIZE_FACTOR} * 2.0 AS estimated_cost_usd
FROM query_history
"""

_DAILY = f"""SELECT warehouse_name, CAST(start_time AS DATE) AS d, sum(credits_used) AS credits
  FROM metering WHERE start_time >= {TODAY} - INTERVAL 30 DAY GROUP BY 1, 2"""

COST_BASELINE_SQL = f"""
SELECT warehouse_name, CAST(round(avg(credits), 4) AS DECIMAL(10,4)) AS avg_daily_credits,
  CAST(round(CAST(stddev_samp(CAST(credits AS DOUBLE)) AS DECIMAL(38,10)), 4) AS DECIMAL(10,4)) AS stddev_daily_credits,
  CAST(round(avg(credits) * 2, 2) AS DECIMAL(10,2)) AS avg_daily_cost_usd,
  {AS_OF} AS baseline_calculated_at
FROM ({_DAILY}) GROUP BY 1
"""

COST_ANOMALIES_SQL = f"""
WITH b AS ({COST_BASELINE_SQL}),
t AS (SELECT warehouse_name, CAST(sum(credits_used) AS DECIMAL(38,4)) AS credits_today FROM metering
      WHERE start_time >= {TODAY} GROUP BY 1),
s AS (SELECT t.warehouse_name, t.credits_today, b.avg_daily_credits AS baseline_avg,
        b.stddev_daily_credits AS baseline_stddev,
        CASE WHEN b.stddev_daily_credits <> 0 THEN CAST(t.credits_today - b.avg_daily_credits AS DOUBLE)
             / CAST(b.stddev_daily_credits AS DOUBLE) END AS z_score,
        b.avg_daily_cost_usd AS baseline_cost_usd
      FROM t JOIN b USING (warehouse_name))
SELECT warehouse_name, credits_today, baseline_avg, baseline_stddev, z_score,
  CASE WHEN z_score > 3 THEN 'CRITICAL ANOMALY (3σ+)' WHEN z_score > 2 THEN 'HIGH ANOMALY (2σ+)'
    ELSE 'MODERATE ANOMALY (1.5σ+)' END AS anomaly_severity,
  CAST(credits_today * 2 AS DOUBLE) AS cost_today_usd, baseline_cost_usd,
  CAST(credits_today * 2 AS DOUBLE) - CAST(baseline_cost_usd AS DOUBLE) AS cost_variance_usd
FROM s WHERE z_score > 1.5
ORDER BY z_score DESC
"""

COST_SPIKES_SQL = f"""
WITH d AS (SELECT CAST(start_time AS DATE) AS usage_date, warehouse_name, sum(credits_used) AS credits
           FROM metering WHERE start_time >= {AS_OF} - INTERVAL 30 DAY GROUP BY 1, 2),
s AS (SELECT *, avg(credits) OVER (PARTITION BY warehouse_name) AS avg_credits,
        stddev_samp(CAST(credits AS DOUBLE)) OVER (PARTITION BY warehouse_name) AS sd FROM d)
SELECT usage_date, warehouse_name, CAST(credits AS DECIMAL(38,4)) AS credits, CAST(avg_credits AS DOUBLE) AS avg_credits,
  CASE WHEN coalesce(sd, 0) = 0 THEN 0.0 ELSE (CAST(credits AS DOUBLE) - avg_credits) / sd END AS z_score
FROM s WHERE CAST(credits AS DOUBLE) > avg_credits * 2.0
ORDER BY usage_date DESC, warehouse_name
"""

WAREHOUSE_COSTS_SQL = f"""
SELECT warehouse_name, CAST(start_time AS DATE) AS usage_date, CAST(sum(credits_used) AS DECIMAL(38,4)) AS total_credits,
  CAST(sum(credits_used) * 3 AS DOUBLE) AS estimated_cost_usd, CAST(count(*) AS BIGINT) AS query_count
FROM metering
WHERE start_time >= {AS_OF} - INTERVAL 7 DAY
  AND warehouse_name IN ('CLINICAL_INIT_WH', 'CLINICAL_CDC_WH', 'CLINICAL_INTERACTIVE_WH')
GROUP BY 1, 2
ORDER BY usage_date DESC, warehouse_name
"""

BUDGET_UTILIZATION_SQL = f"""
WITH s AS (SELECT warehouse_name, CAST(sum(credits_used) * 2 AS DOUBLE) AS spend FROM metering
           WHERE start_time >= DATE '2024-06-01' GROUP BY 1)
SELECT b.warehouse_name, b.monthly_budget_usd, coalesce(s.spend, 0.0) AS month_to_date_spend_usd,
  CAST(b.monthly_budget_usd AS DOUBLE) - coalesce(s.spend, 0.0) AS remaining_budget_usd,
  coalesce(s.spend, 0.0) / NULLIF(CAST(b.monthly_budget_usd AS DOUBLE), 0) * 100 AS budget_utilization_pct,
  b.alert_threshold_pct,
  CASE WHEN coalesce(s.spend, 0.0) / NULLIF(CAST(b.monthly_budget_usd AS DOUBLE), 0) * 100 >= 100 THEN 'BUDGET EXCEEDED'
       WHEN coalesce(s.spend, 0.0) / NULLIF(CAST(b.monthly_budget_usd AS DOUBLE), 0) * 100
            >= CAST(b.alert_threshold_pct AS DOUBLE) THEN 'APPROACHING LIMIT'
       ELSE 'WITHIN BUDGET' END AS budget_status
FROM monthly_budget b LEFT JOIN s ON s.warehouse_name = b.warehouse_name
WHERE b.budget_month = DATE '2024-06-01'
"""

DAILY_COST_TOTAL_SQL = f"""
SELECT CAST(coalesce(sum(credits_used), 0) AS DECIMAL(38,4)) AS total_credits,
  CAST(coalesce(sum(credits_used), 0) * 3 AS DOUBLE) AS total_cost_usd,
  CAST(count(DISTINCT warehouse_name) AS BIGINT) AS warehouses_used, CAST(count(*) AS BIGINT) AS total_queries
FROM metering WHERE CAST(start_time AS DATE) = {TODAY} AND starts_with(warehouse_name, 'CLINICAL')
"""

QUOTA_BREACHES_SQL = """
WITH t AS (SELECT CAST(date_trunc('month', start_time) AS DATE) AS month, start_time, sum(credits_used) AS c
           FROM metering WHERE warehouse_name IN ('CLINICAL_INIT_WH', 'CLINICAL_CDC_WH', 'CLINICAL_INTERACTIVE_WH')
           GROUP BY 1, 2),
r AS (SELECT *, sum(c) OVER (PARTITION BY month ORDER BY start_time ROWS UNBOUNDED PRECEDING) AS running FROM t),
l AS (SELECT * FROM (VALUES ('NOTIFY', 800.0), ('SUSPEND', 1000.0), ('SUSPEND_IMMEDIATE', 1100.0)) v(level, threshold_credits))
SELECT r.month, l.level, CAST(l.threshold_credits AS DOUBLE) AS threshold_credits, min(r.start_time) AS reached_at,
  CAST(arg_min(r.running, r.start_time) AS DECIMAL(38,4)) AS credits_at_breach
FROM r JOIN l ON CAST(r.running AS DOUBLE) >= l.threshold_credits
GROUP BY 1, 2, 3
"""

LATENCY_REPORT_SQL = """
WITH x AS (SELECT query_name, execution_time_ms, success FROM query_log
           UNION ALL SELECT 'ALL', execution_time_ms, success FROM query_log),
s AS (SELECT query_name, execution_time_ms AS v,
        row_number() OVER (PARTITION BY query_name ORDER BY execution_time_ms) - 1 AS rk,
        count(*) OVER (PARTITION BY query_name) AS n
      FROM x WHERE success),
q AS (SELECT query_name,
        (max(v) FILTER (WHERE rk = floor((n - 1) / 2)) + max(v) FILTER (WHERE rk = floor(n / 2))) / 2 AS median_ms,
        max(v) FILTER (WHERE rk = floor(n * 95 / 100)) AS p95_ms,
        max(v) FILTER (WHERE rk = floor(n * 99 / 100)) AS p99_ms
      FROM s GROUP BY 1),
a AS (SELECT query_name, count(*) AS executed, count(*) FILTER (WHERE NOT coalesce(success, false)) AS failed,
        count(*) FILTER (WHERE success) AS success_count,
        avg(execution_time_ms) FILTER (WHERE success) AS mean_ms,
        min(execution_time_ms) FILTER (WHERE success) AS min_ms,
        max(execution_time_ms) FILTER (WHERE success) AS max_ms,
        count(*) FILTER (WHERE success AND execution_time_ms < 100) * 100.0
          / NULLIF(count(*) FILTER (WHERE success), 0) AS pct
      FROM x GROUP BY 1)
SELECT a.query_name, CAST(executed AS BIGINT) AS executed, CAST(failed AS BIGINT) AS failed,
  CAST(success_count AS BIGINT) AS success_count, mean_ms, CAST(median_ms AS DOUBLE) AS median_ms, min_ms, max_ms,
  p95_ms, p99_ms, CAST(pct AS DOUBLE) AS pct_under_sla, pct >= 95 AS target_met
FROM a LEFT JOIN q USING (query_name)
"""

DASHBOARD_LOAD_TIMES_SQL = """
SELECT load_id, CAST(sum(execution_time_ms) AS DOUBLE) AS load_ms, CAST(count(*) AS BIGINT) AS queries,
  CAST(count(*) FILTER (WHERE success = false) AS BIGINT) AS failed, min(timestamp) AS started_at
FROM query_log WHERE load_id IS NOT NULL GROUP BY load_id
"""

COST_ATTRIBUTION_SQL = """
WITH ran AS (
  SELECT m.warehouse_name AS w, m.start_time AS t, q.user_name AS u, sum(date_diff('microsecond', greatest(m.start_time, q.start_time),
    least(m.start_time + INTERVAL 1 HOUR, q.start_time + total_elapsed_time * INTERVAL 1 MILLISECOND))) AS ran
  FROM metering m JOIN query_history q ON q.warehouse_name = m.warehouse_name AND total_elapsed_time > 0
    AND q.start_time < m.start_time + INTERVAL 1 HOUR AND q.start_time + total_elapsed_time * INTERVAL 1 MILLISECOND > m.start_time
  GROUP BY ALL
), shares AS (SELECT *, ran / sum(ran) OVER (PARTITION BY w, t) AS share FROM ran)
SELECT CAST(date_trunc('month', start_time) AS DATE) AS usage_month, warehouse_name, u AS user_name,
  sum(CAST(credits_used AS DOUBLE) * coalesce(share, 1)) AS credits, 2 * credits AS cost_usd
FROM metering LEFT JOIN shares ON w = warehouse_name AND t = start_time
GROUP BY usage_month, warehouse_name, u
"""
