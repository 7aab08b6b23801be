"""Cost, budget, anomaly and latency jobs over the usage tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardflow import schemas
from wardflow.config import path_exists, resolve_as_of, tables_root
from wardflow.operators import cost as ops
from wardflow.operators import latency
from wardflow.sources.sinks import append_rows, replace_table
from wardflow.sources.tables import load


def _metering(spark, data_dir):
    return load(spark, data_dir, "metering")


def daily_cost_summary(spark: SparkSession, data_dir: str, as_of: str | None = None, rate: float = 2,
                       budget: float = 100) -> DataFrame:
    return ops.daily_cost_summary(_metering(spark, data_dir), resolve_as_of(spark, as_of), rate, budget)


def cost_today(spark: SparkSession, data_dir: str, as_of: str | None = None, rate: float = 2) -> DataFrame:
    return ops.cost_today(_metering(spark, data_dir), resolve_as_of(spark, as_of), rate)


def expensive_queries(spark: SparkSession, data_dir: str, as_of: str | None = None, rate: float = 2) -> DataFrame:
    return ops.expensive_queries(load(spark, data_dir, "query_history"), resolve_as_of(spark, as_of), rate)


def query_cost(spark: SparkSession, data_dir: str, rate: float = 2, ids: DataFrame | None = None) -> DataFrame:
    return ops.query_cost(load(spark, data_dir, "query_history"), rate, ids)


def baseline_path(spark: SparkSession, data_dir: str) -> str:
    return f"{tables_root(spark, data_dir)}/cost_baseline"


def alert_log_path(spark: SparkSession, data_dir: str) -> str:
    return f"{tables_root(spark, data_dir)}/cost_alert_log"


def cost_baseline(spark: SparkSession, data_dir: str, as_of: str | None = None, rate: float = 2) -> DataFrame:
    """Recompute the baseline and replace the stored baseline table with it."""
    base = ops.cost_baseline(_metering(spark, data_dir), resolve_as_of(spark, as_of), rate)
    return replace_table(base, baseline_path(spark, data_dir))


def cost_anomalies(spark: SparkSession, data_dir: str, as_of: str | None = None, rate: float = 2) -> DataFrame:
    as_of = resolve_as_of(spark, as_of)
    m = _metering(spark, data_dir)
    return ops.cost_anomalies(m, ops.cost_baseline(m, as_of, rate), as_of, rate)


def _append_alert(spark: SparkSession, data_dir: str, alerts: DataFrame) -> DataFrame:
    append_rows(alerts, alert_log_path(spark, data_dir))
    return alerts


def cost_alerts(spark: SparkSession, data_dir: str, as_of: str | None = None, rate: float = 2) -> DataFrame:
    """Append one alert row to the alert log when any warehouse is over 2σ today."""
    as_of = resolve_as_of(spark, as_of)
    alerts = ops.cost_alerts(cost_anomalies(spark, data_dir, as_of, rate), as_of)
    return _append_alert(spark, data_dir, alerts)


def cost_anomaly_job(spark: SparkSession, data_dir: str, as_of: str | None = None, rate: float = 2) -> DataFrame:
    """Replace the baseline, score today against the stored baseline, alert when over 2σ."""
    as_of = resolve_as_of(spark, as_of)
    stored = cost_baseline(spark, data_dir, as_of, rate)
    anomalies = ops.cost_anomalies(_metering(spark, data_dir), stored, as_of, rate)
    _append_alert(spark, data_dir, ops.cost_alerts(anomalies, as_of))
    return anomalies


def read_alert_log(spark: SparkSession, data_dir: str) -> DataFrame | None:
    path = alert_log_path(spark, data_dir)
    return spark.read.schema(schemas.COST_ALERT_LOG).parquet(path) if path_exists(spark, path) else None


def cost_attribution(spark: SparkSession, data_dir: str, rate: float = 2.0) -> DataFrame:
    return ops.cost_attribution(load(spark, data_dir, "metering"), load(spark, data_dir, "query_history"), rate)


def cost_spikes(spark: SparkSession, data_dir: str, as_of: str | None = None, multiplier: float = 2.0) -> DataFrame:
    return ops.cost_spikes(_metering(spark, data_dir), resolve_as_of(spark, as_of), multiplier)


def warehouse_costs(spark: SparkSession, data_dir: str, as_of: str | None = None, days: int = 7,
                    rate: float = 3) -> DataFrame:
    return ops.warehouse_costs(_metering(spark, data_dir), resolve_as_of(spark, as_of), days, rate)


def budget_utilization(spark: SparkSession, data_dir: str, as_of: str | None = None, rate: float = 2) -> DataFrame:
    return ops.budget_utilization(load(spark, data_dir, "monthly_budget"), _metering(spark, data_dir),
                                  resolve_as_of(spark, as_of), rate)


def daily_cost_total(spark: SparkSession, data_dir: str, as_of: str | None = None, rate: float = 3) -> DataFrame:
    return ops.daily_cost_total(_metering(spark, data_dir), resolve_as_of(spark, as_of), rate)


def quota_breaches(spark: SparkSession, data_dir: str, quota: float = 1000) -> DataFrame:
    return ops.quota_breaches(_metering(spark, data_dir), quota)


def latency_report(spark: SparkSession, data_dir: str, sla_ms: float = 100) -> DataFrame:
    return latency.latency_report(load(spark, data_dir, "query_log"), sla_ms)


def latency_report_approx(spark: SparkSession, data_dir: str, sla_ms: float = 100) -> DataFrame:
    return latency.latency_report_approx(load(spark, data_dir, "query_log"), sla_ms)


def dashboard_load_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return latency.dashboard_load_times(load(spark, data_dir, "query_log"))
