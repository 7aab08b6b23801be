"""Synthetic data jobs, sized from the curated tables of a data folder.

Generated sizes are the curated patient count plus :data:`EXTRA_PATIENTS`, so
the work grows with the data and shares can be checked at any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardflow.config import new_work_dir, resolve_as_of
from wardflow.operators import synthetic as gen
from wardflow.sources.tables import load

EXTRA_PATIENTS = 10_000
DEFAULT_SEED = 42


def _count(spark, data_dir, name) -> int:
    return load(spark, data_dir, name).count()


def patient_count(spark: SparkSession, data_dir: str, n: int | None = None) -> int:
    return n if n is not None else EXTRA_PATIENTS + _count(spark, data_dir, "curated_patients")


def generate_patients(spark: SparkSession, data_dir: str, n: int | None = None, seed: int = DEFAULT_SEED,
                      as_of: str | None = None) -> DataFrame:
    return gen.generate_patients(spark, patient_count(spark, data_dir, n), seed, resolve_as_of(spark, as_of))


def generate_encounters(spark: SparkSession, data_dir: str, n: int | None = None, seed: int = DEFAULT_SEED,
                        as_of: str | None = None, mean: float = 5) -> DataFrame:
    as_of = resolve_as_of(spark, as_of)
    patients = gen.generate_patients(spark, patient_count(spark, data_dir, n), seed, as_of)
    return gen.generate_encounters(patients, seed, as_of, mean)


def generate_labs(spark: SparkSession, data_dir: str, n: int | None = None, seed: int = DEFAULT_SEED,
                  as_of: str | None = None, mean: float = 3) -> DataFrame:
    as_of = resolve_as_of(spark, as_of)
    patients = gen.generate_patients(spark, patient_count(spark, data_dir, n), seed, as_of)
    return gen.generate_labs(gen.generate_encounters(patients, seed, as_of), seed, mean)


def synthetic_clinical_tables(spark: SparkSession, data_dir: str, n: int | None = None, seed: int = DEFAULT_SEED,
                              as_of: str | None = None, root: str | None = None) -> DataFrame:
    """Write generated patients, encounters and labs as Parquet; return their row counts."""
    as_of = resolve_as_of(spark, as_of)
    root = root or new_work_dir(spark, "synthetic")
    patients = gen.generate_patients(spark, patient_count(spark, data_dir, n), seed, as_of)
    patients.write.mode("errorifexists").parquet(f"{root}/patients")
    p = spark.read.parquet(f"{root}/patients")
    gen.generate_encounters(p, seed, as_of).write.mode("errorifexists").parquet(f"{root}/encounters")
    e = spark.read.parquet(f"{root}/encounters")
    gen.generate_labs(e, seed).write.mode("errorifexists").parquet(f"{root}/lab_results")
    counts = [(t, spark.read.parquet(f"{root}/{t}").count()) for t in ("patients", "encounters", "lab_results")]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def generate_seed_tables(spark: SparkSession, data_dir: str, seed: int = 7, as_of: str | None = None,
                         root: str | None = None) -> DataFrame:
    """Compliance-demo tables sized like the curated tables; written as Parquet, counts returned."""
    sizes = [_count(spark, data_dir, f"curated_{t}") for t in ("patients", "encounters", "lab_results")]
    tables = gen.generate_seed_tables(spark, *sizes, seed=seed, as_of=resolve_as_of(spark, as_of))
    root = root or new_work_dir(spark, "seed_tables")
    counts = []
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{root}/{name}")
        counts.append((name, spark.read.parquet(f"{root}/{name}").count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return gen.dataset_summary(*[load(spark, data_dir, f"curated_{t}") for t in ("patients", "encounters", "lab_results")])
