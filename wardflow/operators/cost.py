"""Warehouse cost, budget and anomaly reports over metering and query history.

Credits stay exact decimals through every sum; dollar amounts are the exact
decimal product converted to double once.  Daily aggregates are small (one
row per warehouse and day), so the per-warehouse statistics over them are
cheap however large the metering table grows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions import dates
from wardflow.functions.text import size_factor

MAIN_WAREHOUSES = ("CLINICAL_INIT_WH", "CLINICAL_CDC_WH", "CLINICAL_INTERACTIVE_WH")


def dollars(credits: Column, rate: float) -> Column:
    """Exact credits times the rate, as a double."""
    return (credits * F.lit(rate)).cast("double")


def daily_cost_summary(metering: DataFrame, as_of: str, rate: float = 2, budget: float = 100,
                       days: int = 30) -> DataFrame:
    """Credits, rows, data scanned, cost and budget use per day, warehouse and size."""
    m = metering.filter(F.col("start_time") >= dates.midnight_minus(as_of, days=days))
    out = m.groupBy(F.to_date("start_time").alias("usage_date"), "warehouse_name", "warehouse_size").agg(
        F.sum("credits_used").alias("total_credits_used"),
        F.sum("credits_used_compute").alias("compute_credits"),
        F.sum("credits_used_cloud_services").alias("cloud_service_credits"),
        F.count(F.lit(1)).cast("bigint").alias("query_count"),
        (F.sum("bytes_scanned").cast("double") / F.lit(1024.0 ** 3)).alias("gb_scanned"))
    cost = dollars(F.col("total_credits_used"), rate)
    return out.select(
        "usage_date", "warehouse_name", "warehouse_size",
        *[F.col(c).cast("decimal(38,4)").alias(c) for c in ("total_credits_used", "compute_credits", "cloud_service_credits")],
        "query_count", "gb_scanned",
        cost.alias("cost_usd"),
        F.lit(float(budget)).alias("daily_budget_usd"),
        (cost / F.lit(float(budget)) * 100).alias("budget_utilization_pct"),
    ).orderBy(F.col("usage_date").desc(), F.col("compute_credits").desc_nulls_first())


def budget_status_today(cost: Column) -> Column:
    return (F.when(cost > 100, F.lit("OVER BUDGET")).when(cost > 75, F.lit("WARNING: 75%+"))
            .when(cost > 50, F.lit("NORMAL: 50-75%")).otherwise(F.lit("HEALTHY: <50%")))


def cost_today(metering: DataFrame, as_of: str, rate: float = 2, budget: float = 100) -> DataFrame:
    """Today's credits and cost per warehouse, size and state with a budget status."""
    m = metering.filter(F.col("start_time") >= dates.midnight(as_of))
    out = m.groupBy("warehouse_name", "warehouse_size", "state").agg(
        F.sum("credits_used").cast("decimal(38,4)").alias("credits_used_today"))
    cost = dollars(F.col("credits_used_today"), rate)
    return out.select(
        "warehouse_name", "warehouse_size", "state", "credits_used_today",
        cost.alias("cost_usd_today"),
        F.lit(float(budget)).alias("daily_budget"),
        (cost / F.lit(float(budget)) * 100).alias("budget_utilization_pct"),
        budget_status_today(cost).alias("budget_status"))


def estimated_query_cost(elapsed_ms: Column, warehouse_size: Column, rate: float) -> Column:
    """Hours of runtime times credits per hour of the size times the rate."""
    return (elapsed_ms.cast("double") / 3_600_000.0 * size_factor(warehouse_size) * F.lit(float(rate))).cast("double")


def expensive_queries(history: DataFrame, as_of: str, rate: float = 2, k: int = 100, days: int = 7,
                      min_ms: int = 60_000, preview: int = 200) -> DataFrame:
    """The ``k`` costliest recent queries that ran longer than ``min_ms``."""
    q = history.filter((F.col("start_time") >= dates.midnight_minus(as_of, days=days))
                       & (F.col("total_elapsed_time") > min_ms) & F.col("warehouse_name").isNotNull())
    return q.select(
        "query_id", "user_name", "role_name", "warehouse_name", "query_type", "start_time",
        (F.col("total_elapsed_time") / 1000.0).cast("double").alias("execution_seconds"),
        (F.col("bytes_scanned").cast("double") / F.lit(1024.0 ** 3)).alias("gb_scanned"),
        "credits_used_cloud_services",
        estimated_query_cost(F.col("total_elapsed_time"), F.col("warehouse_size"), rate).alias("estimated_cost_usd"),
        F.substring("query_text", 1, preview).alias("query_preview"),
    ).orderBy(F.col("estimated_cost_usd").desc(), F.col("query_id").asc()).limit(k)


def query_cost(history: DataFrame, rate: float = 2, ids: DataFrame | None = None) -> DataFrame:
    """Duration, data scanned, rows and estimated cost of the requested queries."""
    q = history if ids is None else history.join(ids.select("query_id").distinct(), "query_id", "left_semi")
    return q.select(
        "query_id",
        (F.col("total_elapsed_time") / 1000.0).cast("double").alias("execution_seconds"),
        (F.col("bytes_scanned").cast("double") / F.lit(1024.0 ** 3)).alias("gb_scanned"),
        "rows_produced",
        estimated_query_cost(F.col("total_elapsed_time"), F.col("warehouse_size"), rate).alias("estimated_cost_usd"))


def daily_credits(metering: DataFrame, since: Column) -> DataFrame:
    """Exact credits per warehouse and day from ``since`` on; idle days are absent."""
    return (metering.filter(F.col("start_time") >= since)
            .groupBy("warehouse_name", F.to_date("start_time").alias("usage_date"))
            .agg(F.sum("credits_used").alias("credits")))


def cost_baseline(metering: DataFrame, as_of: str, rate: float = 2, days: int = 30) -> DataFrame:
    """Mean and sample deviation of daily credits per warehouse over the last ``days`` days."""
    daily = daily_credits(metering, dates.midnight_minus(as_of, days=days))
    stats = daily.groupBy("warehouse_name").agg(
        F.avg("credits").alias("mean"),
        F.stddev_samp(F.col("credits").cast("double")).alias("sd"))
    return stats.select(
        "warehouse_name",
        F.round("mean", 4).cast("decimal(10,4)").alias("avg_daily_credits"),
        F.round(F.col("sd").cast("decimal(38,10)"), 4).cast("decimal(10,4)").alias("stddev_daily_credits"),
        F.round(F.col("mean") * F.lit(rate), 2).cast("decimal(10,2)").alias("avg_daily_cost_usd"),
        dates.ts(as_of).alias("baseline_calculated_at"))


def severity(z: Column) -> Column:
    return (F.when(z > 3, F.lit("CRITICAL ANOMALY (3σ+)")).when(z > 2, F.lit("HIGH ANOMALY (2σ+)"))
            .otherwise(F.lit("MODERATE ANOMALY (1.5σ+)")))


def cost_anomalies(metering: DataFrame, baseline: DataFrame, as_of: str, rate: float = 2,
                   min_z: float = 1.5) -> DataFrame:
    """Warehouses whose credits today sit more than ``min_z`` deviations above baseline.

    The baseline has one row per warehouse and is joined to the one-row-per-
    warehouse aggregate of today's usage.
    """
    today = (metering.filter(F.col("start_time") >= dates.midnight(as_of))
             .groupBy("warehouse_name").agg(F.sum("credits_used").cast("decimal(38,4)").alias("credits_today")))
    j = today.join(baseline, "warehouse_name")
    sd = F.col("stddev_daily_credits")
    z = F.when(sd != 0, (F.col("credits_today") - F.col("avg_daily_credits")).cast("double") / sd.cast("double"))
    scored = j.select(
        "warehouse_name", "credits_today",
        F.col("avg_daily_credits").alias("baseline_avg"),
        F.col("stddev_daily_credits").alias("baseline_stddev"),
        z.alias("z_score"),
        F.col("avg_daily_cost_usd").alias("baseline_cost_usd"))
    scored = scored.filter(F.col("z_score") > min_z)
    cost = dollars(F.col("credits_today"), rate)
    return scored.select(
        "warehouse_name", "credits_today", "baseline_avg", "baseline_stddev", "z_score",
        severity(F.col("z_score")).alias("anomaly_severity"),
        cost.alias("cost_today_usd"),
        "baseline_cost_usd",
        (cost - F.col("baseline_cost_usd").cast("double")).alias("cost_variance_usd"),
    ).orderBy(F.col("z_score").desc())


def cost_alerts(anomalies: DataFrame, as_of: str, threshold: float = 2.0, alert_id: str | None = None) -> DataFrame:
    """One unacknowledged COST_ANOMALY row when any warehouse exceeds ``threshold``; else none."""
    alert_id = alert_id or f"COST-{uuid.uuid4().hex}"
    n = anomalies.filter(F.col("z_score") > threshold).agg(F.count(F.lit(1)).cast("int").alias("anomaly_count"))
    return n.filter(F.col("anomaly_count") > 0).select(
        F.lit(alert_id).alias("alert_id"),
        dates.ts(as_of).alias("alert_timestamp"),
        F.lit("COST_ANOMALY").alias("alert_type"),
        F.format_string(f"%d warehouse(s) exceeded the %sσ threshold today", F.col("anomaly_count"),
                        F.lit(f"{threshold:g}")).alias("alert_message"),
        "anomaly_count",
        F.lit(False).alias("acknowledged"),
        F.lit(None).cast("string").alias("acknowledged_by"),
        F.lit(None).cast("timestamp_ntz").alias("acknowledged_at"))


HOUR = 3_600_000_000


def cost_attribution(metering: DataFrame, history: DataFrame, rate: float = 2.0) -> DataFrame:
    """Metered credits per month, warehouse and user whose queries ran at the time; idle hours have a null user.

    The credits of a metered hour are split in proportion to the time each
    query ran within it.  Queries meet only the hours that they touch: both
    sides are joined by warehouse and clock hour.
    """
    hours = metering.select("warehouse_name", "start_time", F.col("credits_used").cast("double").alias("credits"),
                            dates.micros(F.col("start_time")).alias("begin"))
    begin = dates.micros(F.col("start_time"))
    runs = history.filter(F.col("warehouse_name").isNotNull() & (F.col("total_elapsed_time") > 0)).select(
        "warehouse_name", "user_name", begin.alias("from"), (begin + F.col("total_elapsed_time") * 1000).alias("to"))

    def clock_hours(first, last):
        return F.explode(F.sequence(F.floor(first / HOUR), F.floor((last - 1) / HOUR))).alias("clock_hour")

    met = hours.select("warehouse_name", "begin", clock_hours(F.col("begin"), F.col("begin") + HOUR)).join(
        runs.select("*", clock_hours(F.col("from"), F.col("to"))), ["warehouse_name", "clock_hour"])
    # A metered hour can touch two clock hours; a query in both counts in the first they share.
    first = F.floor(F.greatest("begin", "from") / HOUR)
    ran = F.least(F.col("to"), F.col("begin") + HOUR) - F.greatest("begin", "from")
    used = met.filter((F.col("clock_hour") == first) & (ran > 0)).groupBy("warehouse_name", "begin", "user_name").agg(F.sum(ran).alias("ran"))
    share = F.coalesce(F.col("ran") / F.sum("ran").over(Window.partitionBy("warehouse_name", "begin")), F.lit(1.0))
    return hours.join(used, ["warehouse_name", "begin"], "left").select(
        F.trunc("start_time", "month").alias("usage_month"), "warehouse_name", "user_name", (F.col("credits") * share).alias("credits")) \
        .groupBy("usage_month", "warehouse_name", "user_name").agg(
            F.sum("credits").alias("credits"), (F.sum("credits") * rate).alias("cost_usd"))


def cost_spikes(metering: DataFrame, as_of: str, multiplier: float = 2.0, days: int = 30) -> DataFrame:
    """Warehouse-days whose credits exceed ``multiplier`` times the warehouse's daily mean."""
    daily = daily_credits(metering, dates.minus(as_of, days=days))
    w = Window.partitionBy("warehouse_name")
    c = F.col("credits").cast("double")
    with_stats = daily.select(
        "usage_date", "warehouse_name", F.col("credits").cast("decimal(38,4)").alias("credits"),
        ((F.sum("credits").over(w) * F.lit(10000)).cast("double") / (F.count("credits").over(w) * F.lit(10000.0))).alias("avg_credits"),
        F.stddev_samp(c).over(w).alias("_sd"))
    z = F.when(F.coalesce(F.col("_sd"), F.lit(0.0)) == 0, F.lit(0.0)).otherwise(
        (F.col("credits").cast("double") - F.col("avg_credits")) / F.col("_sd"))
    return (with_stats.filter(F.col("credits").cast("double") > F.col("avg_credits") * F.lit(multiplier))
            .select("usage_date", "warehouse_name", "credits", "avg_credits", z.alias("z_score"))
            .orderBy(F.col("usage_date").desc(), "warehouse_name"))


def warehouse_costs(metering: DataFrame, as_of: str, days: int = 7, rate: float = 3,
                    warehouses=MAIN_WAREHOUSES, by_day: bool = True) -> DataFrame:
    """Credits, cost and metering rows of the main warehouses, per day or in total."""
    m = metering.filter((F.col("start_time") >= dates.minus(as_of, days=days))
                        & F.col("warehouse_name").isin(*warehouses))
    keys = ["warehouse_name", F.to_date("start_time").alias("usage_date")] if by_day else ["warehouse_name"]
    out = m.groupBy(*keys).agg(
        F.sum("credits_used").cast("decimal(38,4)").alias("total_credits"),
        F.count(F.lit(1)).cast("bigint").alias("query_count"))
    cols = ["warehouse_name"] + (["usage_date"] if by_day else [])
    return out.select(*cols, "total_credits", dollars(F.col("total_credits"), rate).alias("estimated_cost_usd"),
                      "query_count").orderBy(*([F.col("usage_date").desc()] if by_day else []), "warehouse_name")


def budget_utilization(budgets: DataFrame, metering: DataFrame, as_of: str, rate: float = 2) -> DataFrame:
    """Month-to-date spend against each budget row of the current month."""
    month_start = F.trunc(dates.as_of_date(as_of), "month")
    spend = (metering.filter(F.col("start_time") >= month_start.cast("timestamp_ntz"))
             .groupBy("warehouse_name").agg(dollars(F.sum("credits_used"), rate).alias("spend")))
    b = budgets.filter(F.col("budget_month") == month_start)
    j = b.join(spend, "warehouse_name", "left")
    s = F.coalesce(F.col("spend"), F.lit(0.0))
    budget = F.col("monthly_budget_usd").cast("double")
    pct = F.try_divide(s, budget) * 100
    status = (F.when(pct >= 100, F.lit("BUDGET EXCEEDED"))
              .when(pct >= F.col("alert_threshold_pct").cast("double"), F.lit("APPROACHING LIMIT"))
              .otherwise(F.lit("WITHIN BUDGET")))
    return j.select(
        "warehouse_name", "monthly_budget_usd", s.alias("month_to_date_spend_usd"),
        (budget - s).alias("remaining_budget_usd"), pct.alias("budget_utilization_pct"),
        "alert_threshold_pct", status.alias("budget_status"))


def daily_cost_total(metering: DataFrame, as_of: str, rate: float = 3, prefix: str = "CLINICAL") -> DataFrame:
    """One row for today's clinical warehouses; zeros when idle."""
    m = metering.filter((F.to_date("start_time") == dates.as_of_date(as_of))
                        & F.col("warehouse_name").startswith(prefix))
    out = m.agg(F.sum("credits_used").alias("c"), F.count_distinct("warehouse_name").alias("w"),
                F.count(F.lit(1)).alias("n"))
    total = F.coalesce(F.col("c"), F.lit(0).cast("decimal(38,4)")).cast("decimal(38,4)")
    return out.select(total.alias("total_credits"), dollars(total, rate).alias("total_cost_usd"),
                      F.col("w").cast("bigint").alias("warehouses_used"),
                      F.col("n").cast("bigint").alias("total_queries"))


QUOTA_LEVELS = (("NOTIFY", 80), ("SUSPEND", 100), ("SUSPEND_IMMEDIATE", 110))


def quota_breaches(metering: DataFrame, quota: float = 1000, warehouses=MAIN_WAREHOUSES) -> DataFrame:
    """When the shared monthly quota first reached each level.

    Credits are summed per start time, then per day.  Running totals over
    the days of a month (at most 31 rows) find the day each level is
    crossed; only that day's start times are then ordered, starting from the
    total of the days before it.  No window ever holds a whole month.
    """
    m = metering.filter(F.col("warehouse_name").isin(*warehouses))
    per_time = m.groupBy(F.trunc(F.to_date("start_time"), "month").alias("month"), "start_time").agg(
        F.sum("credits_used").alias("c")).withColumn("day", F.to_date("start_time"))
    per_day = per_time.groupBy("month", "day").agg(F.sum("c").alias("c_day"))
    by_day = Window.partitionBy("month").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = per_day.withColumn("end_total", F.sum("c_day").over(by_day)).withColumn(
        "start_total", F.col("end_total") - F.col("c_day"))
    levels = F.array(*[F.struct(F.lit(name).alias("level"), F.lit(quota * pct / 100.0).alias("threshold_credits"))
                       for name, pct in QUOTA_LEVELS])
    crossing = (days.withColumn("_l", F.explode(levels)).select("month", "day", "start_total", "end_total", "_l.*")
                .filter(F.col("end_total").cast("double") >= F.col("threshold_credits"))
                .groupBy("month", "level", "threshold_credits")
                .agg(F.min_by(F.struct("day", "start_total"), F.col("day")).alias("_d"))
                .select("month", "level", "threshold_credits", F.col("_d.day").alias("day"),
                        F.col("_d.start_total").alias("start_total")))
    in_day = Window.partitionBy("month", "day").orderBy("start_time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    times = (per_time.join(crossing.select("month", "day").distinct(), ["month", "day"], "left_semi")
             .withColumn("day_running", F.sum("c").over(in_day)))
    hit = (times.join(crossing, ["month", "day"])
           .withColumn("running", F.col("start_total") + F.col("day_running"))
           .filter(F.col("running").cast("double") >= F.col("threshold_credits")))
    first = hit.groupBy("month", "level", "threshold_credits").agg(
        F.min_by(F.struct("start_time", "running"), F.col("start_time")).alias("_f"))
    return first.select("month", "level", "threshold_credits", F.col("_f.start_time").alias("reached_at"),
                        F.col("_f.running").cast("decimal(38,4)").alias("credits_at_breach"))
