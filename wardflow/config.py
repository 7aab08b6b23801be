"""Settings shared by the jobs: reporting time, roles and working folders."""

from __future__ import annotations

import functools
import hashlib
import os
import secrets
import tempfile
import uuid

from pyspark.sql import Column, SparkSession

#: Close of the reporting period used when a job is given no ``as_of``.
#: Override per session with the ``wardflow.asOf`` setting.
DEFAULT_AS_OF = "2024-06-30 23:30:00"

#: Roles that see unmasked values (masking functions and row policies).
PRIVILEGED_ROLES = ("ACCOUNTADMIN", "CLINICAL_DATA_ENGINEER")

#: Default service identity written by jobs that record who ran them.
DEFAULT_USER = "PIPELINE_SERVICE"
DEFAULT_ROLE = "CLINICAL_DATA_ENGINEER"


#: Secret keying research pseudonyms when neither ``wardflow.pseudonymSecret`` nor
#: the ``WARDFLOW_PSEUDONYM_SECRET`` environment variable is set.  Only local sessions,
#: meant for development, use it.
DEVELOPMENT_SECRET = "wardflow-development-secret"


@functools.cache
def passing_secret() -> str:
    """A random secret that lasts as long as this process and is written nowhere."""
    return secrets.token_hex(32)


def pseudonym_secret(spark: SparkSession, secret: str | None = None) -> Column:
    """Secret for keyed pseudonyms: argument, session setting or environment.

    Without any of these, a session on a cluster uses :func:`passing_secret`: its tables fit together, but not
    with those of other runs, and nobody can work out the ids behind the pseudonyms.

    Returned as a one-row subquery, not as a literal, so that plans and the
    event logs made from them don't show it.
    """
    secret = secret or spark.conf.get("wardflow.pseudonymSecret", None) or os.environ.get("WARDFLOW_PSEUDONYM_SECRET")
    if not secret:
        secret = DEVELOPMENT_SECRET if spark.sparkContext.master.startswith("local") else passing_secret()
    return spark.createDataFrame([(secret,)], "secret string").scalar()


def resolve_as_of(spark: SparkSession, as_of: str | None = None) -> str:
    """Return the reporting time: the argument, the session setting, or the default."""
    if as_of is not None:
        return str(as_of)
    return spark.conf.get("wardflow.asOf", None) or DEFAULT_AS_OF


def shared_root(spark: SparkSession) -> str:
    """Folder every executor can reach, taken from ``spark.checkpoint.dir``.

    On a cluster this setting must name shared storage.  Only a local session
    without the setting gets a fresh folder of its own under the system
    temporary directory, which is then registered as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write tables need a shared folder"
        )
    root = tempfile.mkdtemp(prefix="wardflow-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the shared root for one run of a job."""
    return f"{shared_root(spark)}/wardflow/{name}-{uuid.uuid4().hex[:12]}"


def tables_root(spark: SparkSession, data_dir: str) -> str:
    """Folder of the tables that jobs over ``data_dir`` maintain (baselines, logs, facts)."""
    folder = data_dir.rstrip("/")
    name = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in folder.split("/")[-1])
    return f"{shared_root(spark)}/wardflow/tables/{name or 'default'}-{hashlib.sha256(folder.encode()).hexdigest()[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system Spark uses for it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def rename_path(spark: SparkSession, src: str, dst: str) -> bool:
    """Rename ``src`` to ``dst`` on Spark's file system; False when it fails."""
    jvm = spark.sparkContext._jvm
    s = jvm.org.apache.hadoop.fs.Path(src)
    d = jvm.org.apache.hadoop.fs.Path(dst)
    fs = s.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.rename(s, d))


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Full paths of what lies directly in the folder ``path``; empty when it doesn't exist."""
    if not path_exists(spark, path):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [f"{path}/{status.getPath().getName()}" for status in fs.listStatus(hpath)]


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete ``path`` with all it holds on Spark's file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True):
        raise OSError(f"could not delete {path}")
