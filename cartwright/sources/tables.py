"""Publishing models: views, stored tables and new table versions.

Stored tables live under the shared folder that the cluster names in
``spark.checkpoint.dir``. Every write goes to a path of its own, because
overwriting a Parquet path that the same job reads fails and loses data; a
table is replaced by writing a new version and reading that back.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def storage_root(spark: SparkSession) -> str:
    """The shared folder for stored tables: the session's checkpoint folder.

    When none is set and Spark runs in local mode, a fresh temporary folder is
    set as the checkpoint folder. On a cluster a missing setting is an error,
    because a machine-local folder would not be shared by the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cartwright-"))
    return sc.getCheckpointDir().rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, under the storage root."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{storage_root(spark)}/cartwright/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Name a model without storing it; it is recomputed whenever it is read."""
    df.createOrReplaceTempView(name)
    return df


def publish_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Store a model at ``path``, replacing what is there, and read it back.

    The caller must not pass a path that ``df`` itself reads from.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_version(df: DataFrame, table_folder: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version folder of a table and return its path.

    Version folders sort by time, and a version is complete once Spark's job
    commit has written its ``_SUCCESS`` marker; an interrupted write leaves an
    incomplete folder that readers never pick.
    """
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    path = f"{table_folder.rstrip('/')}/v-{stamp}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_table(spark: SparkSession, path: str | None) -> DataFrame | None:
    """A stored Parquet table, or None when there is none at ``path``.

    A write that stopped before its commit can leave a folder without data
    files; that is no table either.
    """
    if path is None:
        return None
    try:
        return spark.read.parquet(path)
    except Exception as err:
        if any(x in str(err) for x in ("PATH_NOT_FOUND", "does not exist", "UNABLE_TO_INFER_SCHEMA")):
            return None
        raise


def commit_version(spark: SparkSession, table_folder: str, version_path: str, **state: str) -> None:
    """Record a finished version in the table's commit log, with run state.

    The log is a small append-only Parquet table beside the versions. A version
    becomes current only once its log row is written, so a run that stops
    before this point leaves the previous version current.
    """
    row = {"version_path": version_path, **{k: str(v) for k, v in state.items()}}
    schema = ", ".join(f"{k} string" for k in row)
    log = spark.createDataFrame([tuple(row.values())], schema).withColumn(
        "committed_at", F.current_timestamp()
    )
    log.write.mode("append").parquet(f"{table_folder.rstrip('/')}/_log")


def latest_commit(spark: SparkSession, table_folder: str) -> dict[str, str] | None:
    """The newest commit-log row of a table (one small row), or None if none."""
    log = read_table(spark, f"{table_folder.rstrip('/')}/_log")
    if log is None:
        return None
    rows = log.orderBy(log.committed_at.desc(), log.version_path.desc()).limit(1).collect()
    return rows[0].asDict() if rows else None


def current_version(spark: SparkSession, table_folder: str) -> DataFrame | None:
    """The current version of a versioned table, or None if it has none yet."""
    commit = latest_commit(spark, table_folder)
    return None if commit is None else spark.read.parquet(commit["version_path"])


# --- month-partitioned tables ----------------------------------------------------
#
# A month-partitioned table is a set of month folders plus a manifest: a small
# append-only Parquet log of (month, path) rows. The current folder of a month
# is its latest manifest row. Replacing months writes new folders first and
# then appends one manifest file naming all of them, so readers see every
# month either old or new, never half-written; months not named keep their
# stored files untouched.


#: Stands for the folder of a month that has lost all its rows.
EMPTY_MONTH = ""


def _manifest_path(table_folder: str) -> str:
    return f"{table_folder.rstrip('/')}/_manifest"


def commit_months(spark: SparkSession, table_folder: str, entries: dict[str, str], tag: str) -> None:
    """Make each ``month -> folder`` entry current, in one manifest append."""
    if not entries:
        return
    rows = [(str(m), p, tag) for m, p in sorted(entries.items())]
    spark.createDataFrame(rows, "month string, path string, tag string").withColumn(
        "committed_at", F.current_timestamp()
    ).coalesce(1).write.mode("append").parquet(_manifest_path(table_folder))


def current_months(spark: SparkSession, table_folder: str) -> dict[str, dict[str, str]]:
    """Current entry per month: ``{month: {"path": ..., "tag": ...}}``.

    The manifest holds one row per month replacement, so what reaches the
    Spark driver is bounded by the number of months, not by the data.
    """
    log = read_table(spark, _manifest_path(table_folder))
    if log is None:
        return {}
    latest = log.groupBy("month").agg(
        F.max(F.struct("committed_at", "path", "tag")).alias("c")
    )
    return {r["month"]: {"path": r["c"]["path"], "tag": r["c"]["tag"]} for r in latest.collect()}


def read_months(spark: SparkSession, table_folder: str, schema=None) -> DataFrame | None:
    """The current contents of a month-partitioned table, or None if it has no months."""
    paths = [m["path"] for _, m in sorted(current_months(spark, table_folder).items()) if m["path"] != EMPTY_MONTH]
    if not paths:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*paths)


def new_month_folder(table_folder: str, month: str) -> str:
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{table_folder.rstrip('/')}/month-{month}/gen-{stamp}-{uuid.uuid4().hex[:8]}"
