"""Reading the catalog, history and record tables, and writing snapshots.

Catalog tables are never updated in place: a job writes a new snapshot folder
and readers switch to it. Writes are restart-safe: a snapshot counts only once
its ``_SUCCESS`` marker exists, so a rerun after a stop rewrites an unfinished
snapshot and reuses a finished one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def finished_attempt(spark: SparkSession, path: str) -> str | None:
    """The first finished ``attempt=...`` folder under ``path``, if any."""
    hpath, fs = _fs(spark, f"{path.rstrip('/')}/attempt=*/_SUCCESS")
    found = fs.globStatus(hpath)
    if not found:
        return None
    done = sorted(str(st.getPath().getParent().toString()) for st in found)
    return done[0]


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` once under ``path`` as Parquet and return the stored rows.

    Each try writes a fresh ``attempt=<uuid>`` folder and nothing is ever
    overwritten or deleted. The first finished attempt is the snapshot, so a
    rerun after a stop reuses it; unfinished attempts are ignored.
    """
    spark = df.sparkSession
    done = finished_attempt(spark, path)
    if done is None:
        target = f"{path.rstrip('/')}/attempt={uuid.uuid4().hex}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        done = finished_attempt(spark, path)
    return spark.read.parquet(done)


def write_json_once(df: DataFrame, path: str) -> str:
    """Write ``df`` once under ``path`` as JSON lines (null fields kept); return the folder."""
    spark = df.sparkSession
    done = finished_attempt(spark, path)
    if done is None:
        target = f"{path.rstrip('/')}/attempt={uuid.uuid4().hex}"
        df.write.mode("errorifexists").option("ignoreNullFields", "false").json(target)
        done = finished_attempt(spark, path)
    return done


def append_history(df: DataFrame, table_dir: str, run_key: str, partition: str) -> DataFrame:
    """Add one run's rows to a history table, at most once per run key.

    Rows land in ``<table_dir>/<partition>/run=<run_key>/`` (for example
    ``run_date=2025-01-01``), so date filters prune folders and a rerun of the
    same run finds its rows already stored.
    """
    return write_snapshot(df, f"{table_dir.rstrip('/')}/{partition}/run={run_key}")


def read_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """The rows of all runs of a history table, with their ``run_date`` and ``run``."""
    hpath, fs = _fs(spark, f"{table_dir.rstrip('/')}/*/run=*/attempt=*/_SUCCESS")
    runs: dict[str, str] = {}
    for attempt in sorted(str(st.getPath().getParent().toString()) for st in fs.globStatus(hpath) or []):
        runs.setdefault(attempt.rsplit("/", 1)[0], attempt)
    return spark.read.option("basePath", table_dir).parquet(*runs.values()).drop("attempt")


def run_key(run_at: str) -> str:
    """Folder-safe key of a run time, e.g. ``20250101T000000Z``."""
    return run_at.replace("-", "").replace(":", "").replace("+0000", "Z")


def run_partition(run_at: str) -> str:
    """Date partition of a run time, e.g. ``run_date=2025-01-01``."""
    return f"run_date={run_at[:10]}"


def table_fingerprint(spark: SparkSession, base_dir: str, names: list[str]) -> str:
    """Identity of the current contents of some tables: path, byte size and newest change time.

    Results derived from these tables can be stored under this fingerprint
    and reused until a table is rewritten.
    """
    return "|".join(path_fingerprint(spark, f"{base_dir.rstrip('/')}/{name}.parquet") for name in names)


def path_fingerprint(spark: SparkSession, path: str) -> str:
    """Identity of the current contents of a file or folder: path, byte size, number of files and newest change time."""
    hpath, fs = _fs(spark, path)
    files = list_files(spark, path)
    newest = max([fs.getFileStatus(hpath).getModificationTime(), *(changed for _, _, changed in files)])
    return f"{path}:{sum(size for _, size, _ in files)}:{len(files)}:{newest}"


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Path, byte size and change time of every file at ``path``, a file or a folder."""
    hpath, fs = _fs(spark, path)
    found, files = fs.listFiles(hpath, True), []
    while found.hasNext():
        status = found.next()
        files.append((str(status.getPath().toString()), status.getLen(), status.getModificationTime()))
    return files
