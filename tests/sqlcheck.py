"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "raw_patients", "raw_encounters", "raw_prescriptions", "raw_lab_results", "raw_vital_signs",
    "curated_patients", "curated_encounters", "curated_lab_results", "metering", "query_history",
    "query_log", "monthly_budget", "events", "clinical_notes", "policy_log", "refresh_log", "catalog_entries",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.12g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_key)


def compare(df, sql: str, data_dir: str) -> list[str]:
    """Differences between the DataFrame and the statement; empty when equal."""
    con = duck(data_dir)
    cols, expected = rows_of_sql(con, sql)
    problems = []
    if list(df.columns) != list(cols):
        problems.append(f"columns differ: spark={df.columns} sql={cols}")
    got = rows_of_spark(df)
    if len(got) != len(expected):
        problems.append(f"row counts differ: spark={len(got)} sql={len(expected)}")
    if got != expected:
        missing = [r for r in expected if r not in set(got)][:3]
        extra = [r for r in got if r not in set(expected)][:3]
        problems.append(f"rows differ; only in sql: {missing}; only in spark: {extra}")
    return problems
