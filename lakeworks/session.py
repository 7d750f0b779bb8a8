"""Session helpers: a tuned local session for tests and tools, and the shared work folder.

Every job that writes (the lake, JSON code tables, ledgers, logs, streaming checkpoints) writes below
one shared folder. On a cluster that folder is the one the cluster names in ``spark.checkpoint.dir``,
so every executor sees it and lost executors can be replaced without losing state. Only when the
setting is absent (a laptop, a unit test) do we create a fresh folder of our own and register it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_OWN_DIR: dict[int, str] = {}
BATCH_BYTES = 4 << 20


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "lakeworks") -> SparkSession:
    """A local session with the settings the library relies on (UTC, AQE, Arrow, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for outputs and checkpoints.

    Read from ``spark.checkpoint.dir`` (or the directory already set on the context). When neither is
    set, a new folder is made once per session and registered as the checkpoint directory.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    key = id(sc)
    if key not in _OWN_DIR:
        _OWN_DIR[key] = tempfile.mkdtemp(prefix="run-")
        sc.setCheckpointDir(_OWN_DIR[key])
    return _OWN_DIR[key]


def run_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one run of one job under the shared root; a new one unless ``run_id`` is given."""
    rid = run_id or uuid.uuid4().hex[:12]
    return f"{shared_root(spark)}/lakeworks/{job}/{rid}"


def in_small_batches(rows: DataFrame, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Lets Spark hand rows with texts to Python by a few megabytes at a time, in this session from now on.

    Spark and Python both hold a batch, and its results, in every running task. Returns ``rows``.
    """
    rows.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", batch_bytes)
    return rows


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so stdlib code can open a local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path
