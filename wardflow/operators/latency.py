"""Dashboard latency reports over a query log.

Percentiles pick the value at a zero-based rank of the sorted latencies.  The
exact ranks are found without holding a query's latencies in one task: a
first pass counts rows per (query, latency bucket) on a fine logarithmic
scale, the bucket holding each wanted rank is located from those small
counts, and only rows of that bucket are ranked by value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Buckets per doubling of latency for the first ranking pass.
BUCKETS_PER_OCTAVE = 256


def log_bucket(v: Column) -> Column:
    """Monotone bucket of a latency: finer than 0.3% of its value, any sign."""
    pos = F.floor(F.log2(F.lit(1.0) + F.abs(v)) * BUCKETS_PER_OCTAVE)
    return F.when(v >= 0, pos).otherwise(-pos - 1).cast("bigint")


def values_at_ranks(rows: DataFrame, group: str, value: str, wanted: DataFrame) -> DataFrame:
    """Value at each wanted zero-based rank of ``value`` within ``group``.

    ``wanted`` has columns ``(group, name, rank)``; the result has
    ``(group, name, value)``.  Work per task is bounded by the rows of one
    fine bucket, not by the size of a group.
    """
    b = rows.select(group, value, log_bucket(F.col(value)).alias("_b"))
    counts = b.groupBy(group, "_b").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(group).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counts.withColumn("_hi", F.sum("_n").over(w)).withColumn("_lo", F.col("_hi") - F.col("_n"))
    target = (wanted.join(cum, group)
              .filter((F.col("rank") >= F.col("_lo")) & (F.col("rank") < F.col("_hi")))
              .select(group, "name", "_b", (F.col("rank") - F.col("_lo")).alias("_r")))
    in_bucket = (b.join(target.select(group, "_b").distinct(), [group, "_b"], "left_semi")
                 .groupBy(group, "_b", value).agg(F.count(F.lit(1)).alias("_n")))
    w2 = Window.partitionBy(group, "_b").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = in_bucket.withColumn("_hi", F.sum("_n").over(w2)).withColumn("_lo", F.col("_hi") - F.col("_n"))
    return (target.join(ranked, [group, "_b"])
            .filter((F.col("_r") >= F.col("_lo")) & (F.col("_r") < F.col("_hi")))
            .select(group, "name", F.col(value).alias("value")))


ALL = "ALL"


def _with_total(log: DataFrame) -> DataFrame:
    """Each row once under its own query name and once under ``ALL``."""
    return log.withColumn("query_name", F.explode(F.array(F.col("query_name"), F.lit(ALL))))


def _summary(log: DataFrame, sla_ms: float) -> DataFrame:
    ok = F.col("success") == F.lit(True)
    ms = F.when(ok, F.col("execution_time_ms"))
    return _with_total(log).groupBy("query_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("executed"),
        F.count_if(~F.coalesce(ok, F.lit(False))).cast("bigint").alias("failed"),
        F.count(ms).cast("bigint").alias("success_count"),
        F.avg(ms).cast("double").alias("mean_ms"),
        F.min(ms).cast("double").alias("min_ms"),
        F.max(ms).cast("double").alias("max_ms"),
        F.count_if(ok & (F.col("execution_time_ms") < sla_ms)).alias("_under"),
    )


def _finish(summary: DataFrame, quantiles: DataFrame | None, sla_ms: float) -> DataFrame:
    out = summary if quantiles is None else summary.join(quantiles, "query_name", "left")
    pct = F.when(F.col("success_count") > 0, F.col("_under") * 100.0 / F.col("success_count"))
    return out.select(
        "query_name", "executed", "failed", "success_count", "mean_ms",
        F.col("median_ms").cast("double"), "min_ms", "max_ms",
        F.col("p95_ms").cast("double"), F.col("p99_ms").cast("double"),
        pct.cast("double").alias("pct_under_sla"),
        (pct >= 95).alias("target_met"))


def latency_report(query_log: DataFrame, sla_ms: float = 100) -> DataFrame:
    """Per query and overall: counts, mean, median, extremes, p95, p99 and SLA share."""
    summary = _summary(query_log, sla_ms)
    successes = _with_total(query_log.filter(F.col("success") == F.lit(True))).select(
        "query_name", "execution_time_ms")
    n = F.col("success_count")
    wanted_cols = {
        "lo": F.floor((n - 1) / 2), "hi": F.floor(n / 2),
        "p95": F.floor(n * 95 / 100), "p99": F.floor(n * 99 / 100),
    }
    wanted = summary.filter(n > 0).select(
        "query_name", F.explode(F.array(*[F.struct(F.lit(k).alias("name"), v.cast("bigint").alias("rank"))
                                          for k, v in wanted_cols.items()])).alias("_w")
    ).select("query_name", "_w.name", "_w.rank")
    vals = values_at_ranks(successes, "query_name", "execution_time_ms", wanted)
    q = vals.groupBy("query_name").pivot("name", list(wanted_cols)).agg(F.first("value"))
    q = q.select("query_name", ((F.col("lo") + F.col("hi")) / 2).alias("median_ms"),
                 F.col("p95").alias("p95_ms"), F.col("p99").alias("p99_ms"))
    return _finish(summary, q, sla_ms)


#: The sketch returns the value of 1-based rank ceil(p * n); the report's rank is
#: the 0-based floor(n * p).  Raising p by a hair makes the two agree whenever
#: n * p is a whole number, and changes nothing otherwise.
RANK_NUDGE = 1e-9


def latency_report_approx(query_log: DataFrame, sla_ms: float = 100, accuracy: int = 10000) -> DataFrame:
    """As :func:`latency_report` with sketch percentiles (rank error at most n/accuracy)."""
    ok = F.col("success") == F.lit(True)
    ms = F.when(ok, F.col("execution_time_ms"))
    summary = _with_total(query_log).groupBy("query_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("executed"),
        F.count_if(~F.coalesce(ok, F.lit(False))).cast("bigint").alias("failed"),
        F.count(ms).cast("bigint").alias("success_count"),
        F.avg(ms).cast("double").alias("mean_ms"),
        F.min(ms).cast("double").alias("min_ms"),
        F.max(ms).cast("double").alias("max_ms"),
        F.count_if(ok & (F.col("execution_time_ms") < sla_ms)).alias("_under"),
        F.percentile_approx(ms, 0.5 + RANK_NUDGE, accuracy).alias("median_ms"),
        F.percentile_approx(ms, 0.95 + RANK_NUDGE, accuracy).alias("p95_ms"),
        F.percentile_approx(ms, 0.99 + RANK_NUDGE, accuracy).alias("p99_ms"),
    )
    return _finish(summary, None, sla_ms)


def dashboard_load_times(query_log: DataFrame) -> DataFrame:
    """Total time of each dashboard load across its three queries."""
    return query_log.filter(F.col("load_id").isNotNull()).groupBy("load_id").agg(
        F.sum("execution_time_ms").cast("double").alias("load_ms"),
        F.count(F.lit(1)).cast("bigint").alias("queries"),
        F.count_if(F.col("success") == F.lit(False)).cast("bigint").alias("failed"),
        F.min("timestamp").alias("started_at"))
