"""Typed scans with declared schemas.

A scan checks the stored Parquet schema against the declared one before any
row is read: a missing column or a column of another type fails the read,
where an untyped scan would silently yield NULLs.  Undeclared extra columns
are not returned.  Filters and projections placed after the scan still reach
the Parquet reader.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wardflow import schemas


class SchemaMismatch(ValueError):
    """Stored columns do not match the declared schema."""


def _same_type(stored: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.ArrayType) and isinstance(stored, T.ArrayType):
        return _same_type(stored.elementType, declared.elementType)
    return stored == declared


def check_schema(stored: T.StructType, declared: T.StructType, what: str = "table") -> None:
    """Raise :class:`SchemaMismatch` when a declared column is absent or retyped."""
    found = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif not _same_type(found[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


_CHECKED: set[tuple] = set()


def _state(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Size and number of the files under ``path`` and when the folder last changed.

    Three calls whatever the number of files: the file system adds them up.
    """
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(p)
    return summary.getLength(), summary.getFileCount(), fs.getFileStatus(p).getModificationTime()


def check_files(spark: SparkSession, files: list[str], declared: T.StructType) -> None:
    """Raise :class:`SchemaMismatch` when a file lacks a declared column.

    Reads the footer of each file, many at once.  The schemas of most files are the same text, which is looked
    at once only.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()

    def columns(file: str, known: dict[str, set[str]] = {}) -> set[str]:
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
        reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(
            jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(path, conf))
        try:
            stored = reader.getFooter().getFileMetaData().getSchema()
        finally:
            reader.close()
        text = stored.toString()
        if text not in known:
            known[text] = {field.getName() for field in stored.getFields()}
        return known[text]

    with ThreadPoolExecutor(16) as pool:
        for file, found in zip(files, pool.map(columns, files)):
            missing = [name for name in declared.fieldNames() if name not in found]
            if missing:
                raise SchemaMismatch(f"{file}: missing column " + ", ".join(missing))


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Scan Parquet at ``path`` with its declared ``schema``, refusing mismatches.

    The stored schema is merged over all files (footers only), so a file that
    stores a column with another type fails the check, and so does a file
    without a column that others have.  A passed
    check is remembered for the same state of the folder, so repeated scans of
    unchanged files skip the footer job.
    """
    key = (path, schema.json(), *_state(spark, path))
    if key not in _CHECKED:
        stored = spark.read.option("mergeSchema", "true").parquet(path)
        check_schema(stored.schema, schema, path)
        check_files(spark, stored.inputFiles(), schema)
        _CHECKED.add(key)
    return spark.read.schema(schema).parquet(path)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Typed scan of the named table of a data folder."""
    return read_table(spark, table_path(data_dir, name), schemas.TABLES[name])


def load_logs(spark: SparkSession, data_dir: str, names=schemas.CHANGE_LOGS) -> dict[str, DataFrame]:
    """Typed scans of the change logs, by log name."""
    return {n: load(spark, data_dir, n) for n in names}


def read_evolving(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Scan a change log whose later files carry added columns.

    Declared columns are checked as in :func:`read_table`; columns added by
    newer files are kept, and rows from older files read NULL in them.
    """
    merged = spark.read.option("mergeSchema", "true").parquet(path)
    check_schema(merged.schema, schema, path)
    extra = [f for f in merged.schema.fields if f.name not in schema.fieldNames()]
    return spark.read.schema(T.StructType(list(schema.fields) + extra)).parquet(path)
