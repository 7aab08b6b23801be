"""Batch pipeline jobs: rebuild the fact tables from the change logs.

One entry point per job, taking the reporting time and table locations.
Every write raises on failure; a scheduled run records its real outcome in
the access log before re-raising.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow import schemas
from wardflow.config import DEFAULT_ROLE, DEFAULT_USER, path_exists, resolve_as_of, tables_root
from wardflow.operators import changes, cost, facts, governance
from wardflow.parallel import run_concurrently
from wardflow.sources.sinks import append_rows, replace_table
from wardflow.sources.sinks import remove_old_versions as remove_versions
from wardflow.sources.tables import load, load_logs

#: Facts stored clustered by patient and date, so one patient's rows sit in few files.
CLUSTERING = {
    "encounters_fact": ["patient_id", "encounter_date"],
    "lab_results_fact": ["patient_id", "result_date"],
    "prescriptions_fact": ["patient_id", "start_date"],
}
FACT_LOG = {fact: log for fact, (log, _) in facts.FACT_BUILDERS.items()}


def facts_root(spark: SparkSession, data_dir: str) -> str:
    return f"{tables_root(spark, data_dir)}/facts"


def access_log_path(spark: SparkSession, data_dir: str) -> str:
    return f"{tables_root(spark, data_dir)}/access_log"


def append_audit(spark: SparkSession, log_path: str, events, user: str, role: str, as_of: str,
                 status: str = "SUCCESS") -> DataFrame:
    """Append one access-log row per (event, details) pair; return the appended rows.

    Log ids continue above the largest id already in the log.
    """
    start = 1
    if path_exists(spark, log_path):
        top = spark.read.schema(schemas.ACCESS_LOG).parquet(log_path).agg(F.max("log_id")).first()[0]
        start = (top or 0) + 1
    rows = governance.append_audit_rows(spark, list(events), user, role, as_of, status, start)
    if events:
        append_rows(rows, log_path)
    return rows


def rebuild_facts(spark: SparkSession, logs: Mapping[str, DataFrame], as_of: str, root: str) -> dict[str, int]:
    """Write the five facts from the current state of ``logs``; return rows written per fact."""
    def task(fact, log, build):
        return lambda: replace_table(build(logs[log], as_of), f"{root}/{fact}", cluster_by=CLUSTERING.get(fact)).count()

    tasks = {fact: task(fact, log, build) for fact, (log, build) in facts.FACT_BUILDERS.items()}
    written = run_concurrently(tasks)
    return {fact: written[fact] for fact in facts.FACT_BUILDERS}


def _counts_frame(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    return spark.createDataFrame(rows, ddl)


def cdc_to_fact_tables(spark: SparkSession, data_dir: str, as_of: str | None = None, root: str | None = None,
                       user: str = DEFAULT_USER, role: str = DEFAULT_ROLE) -> DataFrame:
    """Typed read of the five logs, current state per key, five facts replaced, one audit row."""
    as_of = resolve_as_of(spark, as_of)
    root = root or facts_root(spark, data_dir)
    try:
        written = rebuild_facts(spark, load_logs(spark, data_dir), as_of, root)
    except Exception as exc:
        append_audit(spark, access_log_path(spark, data_dir), [("FACT_REBUILD", f"failed: {exc}")],
                     user, role, as_of, "FAIL")
        raise
    append_audit(spark, access_log_path(spark, data_dir),
                 [("FACT_REBUILD", ", ".join(f"{k}={v}" for k, v in written.items()))], user, role, as_of)
    return _counts_frame(spark, list(written.items()), "table_name string, row_count bigint")


def remove_old_versions(spark: SparkSession, root: str) -> DataFrame:
    """Keep only the current version of each fact table below ``root``; rows and versions left per table."""
    left = {fact: remove_versions(spark, f"{root}/{fact}") for fact in facts.FACT_BUILDERS}
    return _counts_frame(spark, [(fact, spark.read.parquet(f"{root}/{fact}").count(), n) for fact, n in left.items()],
                         "table_name string, row_count bigint, versions_left bigint")


def pending_by_log(spark: SparkSession, logs: Mapping[str, DataFrame], consumed: Mapping[str, int] | None) -> dict[str, int]:
    """Pending changes per log (six small numbers brought to the driver)."""
    return {r.stream_name: r.pending_changes for r in changes.pending_changes(logs, consumed).collect()}


def reload_facts_if_pending(spark: SparkSession, data_dir: str, as_of: str | None = None,
                            consumed: Mapping[str, int] | None = None, root: str | None = None) -> DataFrame:
    """Rebuild the five facts only when the logs hold unconsumed changes."""
    as_of = resolve_as_of(spark, as_of)
    logs = load_logs(spark, data_dir)
    pending = pending_by_log(spark, logs, consumed)
    ddl = "table_name string, pending bigint, row_count bigint"
    if not pending.get("TOTAL"):
        return _counts_frame(spark, [], ddl)
    written = rebuild_facts(spark, logs, as_of, root or facts_root(spark, data_dir))
    return _counts_frame(spark, [(f, pending[FACT_LOG[f]], n) for f, n in written.items()], ddl)


def scheduled_refresh_run(spark: SparkSession, data_dir: str, as_of: str | None = None,
                          consumed: Mapping[str, tuple[int | None, str | None]] | None = None,
                          user: str = DEFAULT_USER, role: str = DEFAULT_ROLE, root: str | None = None) -> DataFrame:
    """Stream status, pending count, rebuild when pending, 7-day warehouse costs, audited outcome."""
    as_of = resolve_as_of(spark, as_of)
    consumed = consumed or {}
    positions = {k: v[0] for k, v in consumed.items()}
    base = tables_root(spark, data_dir)
    events = []
    status = "SUCCESS"
    result = _counts_frame(spark, [], "table_name string, pending bigint, row_count bigint")
    failure = None
    try:
        logs = load_logs(spark, data_dir)
        st = replace_table(changes.stream_status(logs, consumed, as_of), f"{base}/stream_status")
        events.append(("STREAM_STATUS", f"{st.filter('has_data').count()} of 5 streams have data"))
        pending = pending_by_log(spark, logs, positions)
        events.append(("PENDING_CHANGES", f"{pending.get('TOTAL', 0)} pending"))
        if pending.get("TOTAL"):
            written = rebuild_facts(spark, logs, as_of, root or facts_root(spark, data_dir))
            result = _counts_frame(spark, [(f, pending[FACT_LOG[f]], n) for f, n in written.items()],
                                   "table_name string, pending bigint, row_count bigint")
            events.append(("FACT_REBUILD", ", ".join(f"{k}={v}" for k, v in written.items())))
        costs = replace_table(cost.warehouse_costs(load(spark, data_dir, "metering"), as_of, 7, 3),
                              f"{base}/warehouse_costs")
        events.append(("WAREHOUSE_COSTS", f"{costs.count()} warehouse-days reported"))
    except Exception as exc:
        status, failure = "FAIL", exc
        events.append(("RUN_FAILED", str(exc)))
    append_audit(spark, access_log_path(spark, data_dir), [("SCHEDULED_RUN", "; ".join(f"{e}: {d}" for e, d in events))],
                 user, role, as_of, status)
    if failure is not None:
        raise failure
    return result
