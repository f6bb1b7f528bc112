"""Session helpers: a sensible local session and the shared work folder.

Jobs that keep state (snapshots, stream checkpoints, lineage cuts) write under
the folder the cluster names in ``spark.checkpoint.dir``. Only when that is
unset, as in local tests, a fresh folder is created for the process.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
_local_dir: str | None = None


def local_session(cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured like the cluster: UTC, AQE on, no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("fidelis")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The shared work folder: ``spark.checkpoint.dir``.

    Only a local session may fall back to a fresh temporary folder; on a
    cluster every executor must see the same folder, so it must be set.
    """
    global _local_dir
    path = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} must name a shared folder when running on a cluster"
            )
        if _local_dir is None:
            _local_dir = tempfile.mkdtemp(prefix="fidelis-")
        path = _local_dir
    path = path.rstrip("/")
    spark.sparkContext.setCheckpointDir(path)
    return path


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for one job over given inputs, so reruns resume in place.

    The key includes the library version, so stored results of an older
    version are never mistaken for current ones.
    """
    return f"{shared_dir(spark)}/fidelis/{job}/{_digest(*inputs)}"


def _digest(*inputs: str) -> str:
    from fidelis import __version__

    return hashlib.sha1("\x00".join((__version__,) + inputs).encode()).hexdigest()[:16]


def output_dir(spark: SparkSession, job: str, base_dir: str, tables: list[str], *rules: object) -> str:
    """Folder for one job's stored results, keyed by the current contents of the tables it reads.

    Rewriting any input table, other ``rules`` (whatever else decides the
    result, compared by ``repr``) or a new library version start a new folder;
    a rerun over unchanged inputs finds its finished results.
    """
    from fidelis.sources.tables import table_fingerprint

    return job_dir(spark, job, table_fingerprint(spark, base_dir, tables), *map(repr, rules))


def history_dir(spark: SparkSession, history: str) -> str:
    """The one folder of a history, which the runs over all inputs add to."""
    return f"{shared_dir(spark)}/fidelis/{history}"


def run_name(spark: SparkSession, base_dir: str, tables: list[str], run_at: str, *rules: object) -> str:
    """Name of one run in a history: its time, and a digest of its inputs and ``rules``.

    A repeated run has the same name and adds nothing; other inputs or rules make another run.
    """
    from fidelis.sources.tables import table_fingerprint

    return input_run_name(table_fingerprint(spark, base_dir, tables), run_at, *rules)


def input_run_name(fingerprint: str, run_at: str, *rules: object) -> str:
    """``run_name`` for inputs that are no tables, given their fingerprint."""
    from fidelis.sources.tables import run_key

    return f"{run_key(run_at)}-{_digest(fingerprint, *map(repr, rules))}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back with a short plan.

    Used where one intermediate feeds several results, so it is computed once,
    and where a plan would otherwise grow with every round of an iteration.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
