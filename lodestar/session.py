"""Session defaults and the shared work folder.

Jobs that hand files to one another (a saved model, written splits, a stream
checkpoint) and jobs that cut lineage need a folder every executor can reach.
That folder is the one the cluster names in ``spark.checkpoint.dir``; a local
temporary folder is only chosen when the setting is absent, which is the case
for tests and single-machine runs.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "lodestar", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or return a session with the settings the jobs are tuned for.

    AQE stays on so that joins pick broadcast or skew-split strategies from
    runtime sizes, and the session time zone is UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, choosing a local one only if none is configured."""
    key = application_id(spark)
    root = spark.conf.get(_CHECKPOINT_KEY, None) or _LOCAL_ROOTS.get(key)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root and not _is_local(spark):
        raise RuntimeError(f"set {_CHECKPOINT_KEY} to a folder that all executors share")
    if not root:
        root = _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="lodestar-checkpoint-")
    try:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
    except Exception:
        pass
    return root.rstrip("/")


def _is_local(spark: SparkSession) -> bool:
    """Whether the executors run in this machine's own Spark process."""
    master = spark.conf.get("spark.master", "local")
    return master == "local" or master.startswith("local[")


def application_id(spark: SparkSession) -> str:
    """Identifier of the running application (also under Spark Connect)."""
    try:
        return spark.sparkContext.applicationId
    except Exception:
        return spark.conf.get("spark.app.id", "") or str(id(spark))


def default_parallelism(spark: SparkSession, fallback: int = 10) -> int:
    """The session's default parallelism (total executor cores), or ``fallback``."""
    try:
        return int(spark.sparkContext.defaultParallelism)
    except Exception:
        return int(spark.conf.get("spark.default.parallelism", str(fallback)))


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing path under the shared folder for one run's output."""
    return f"{checkpoint_root(spark)}/lodestar/{name}-{uuid.uuid4().hex}"


def table_path(base_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside a folder of tables."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str):
    """Read the Parquet table ``name`` from a folder of tables."""
    return spark.read.parquet(table_path(base_dir, name))


def materialize(spark: SparkSession, df, name: str):
    """Write ``df`` once as a Parquet table under the shared folder and read it back.

    This cuts the lineage before work that reads the same rows many times
    (grid searches, fold loops).  Unlike ``Dataset.checkpoint``, the plan is
    computed once, and the copy is columnar, so later reads prune columns.
    """
    path = work_path(spark, name)
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path)
