"""Session-level helpers: shared work folders, lineage cuts and guarded broadcasts.

Jobs write intermediate and published data under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), never a machine-local temporary
folder. The setting is read from the session; :func:`ensure_checkpoint_dir`
sets one only when the session has none (local runs and tests).
"""

from __future__ import annotations

import os
import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Row count above which one reference is split off and joined map-side.
HOT_KEY_ROWS_CONF = "spark.ledgerloom.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 200_000
# Largest lookup table broadcast after counting it.
BROADCAST_ROWS_CONF = "spark.ledgerloom.broadcastRows"
DEFAULT_BROADCAST_ROWS = 100_000
# Spark's own setting: delete an execution's shuffle files as soon as it has ended.
FREE_SHUFFLES_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Folders of the tables that this process has written and not discarded.
_MADE: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _conf_int(spark: SparkSession, key: str, default: int) -> int:
    return int(spark.conf.get(key, str(default)))


def hot_key_rows(spark: SparkSession) -> int:
    return _conf_int(spark, HOT_KEY_ROWS_CONF, DEFAULT_HOT_KEY_ROWS)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a fresh local one only when none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = tempfile.mkdtemp(prefix="ledgerloom-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (not the per-application subfolder)."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    return (configured or ensure_checkpoint_dir(spark)).rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder."""
    ensure_checkpoint_dir(spark)
    return "/".join([work_root(spark), "ledgerloom", *parts])


def new_run_path(spark: SparkSession, job: str) -> str:
    """A fresh, never-used folder for one run of a job."""
    return work_path(spark, job, uuid.uuid4().hex)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared folder and read it back.

    This cuts lineage like a reliable checkpoint and survives executor loss,
    but computes the plan once (an unpersisted ``DataFrame.checkpoint`` runs it
    twice) and gives the planner real file sizes for later join choices.
    Each call writes to a fresh folder, so concurrent jobs never collide.
    The shuffle files behind the table are freed once it is complete.
    """
    spark = df.sparkSession
    path = work_path(spark, "materialized", uuid.uuid4().hex)
    before = spark.conf.get(FREE_SHUFFLES_CONF, "false")
    spark.conf.set(FREE_SHUFFLES_CONF, "true")
    try:
        df.write.mode("errorifexists").parquet(path, compression="zstd")
    finally:
        spark.conf.set(FREE_SHUFFLES_CONF, before)
    table = spark.read.parquet(path)
    _MADE[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that :func:`checkpoint` returned, once no later step reads them.

    Only folders written by this process are deleted; any other DataFrame raises ``KeyError``.
    """
    for table in tables:
        spark = table.sparkSession
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_MADE.pop(table))
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def checked_broadcast(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Broadcast ``df`` when it has at most ``max_rows`` rows, else return it for a shuffle join.

    The count runs as its own small job; only a side whose size was just
    measured is ever broadcast.
    """
    spark = df.sparkSession
    limit = max_rows if max_rows is not None else _conf_int(spark, BROADCAST_ROWS_CONF, DEFAULT_BROADCAST_ROWS)
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through the Hadoop file system of the session."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)




_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per application.

    Operators that run Python inside tasks (MIME and spreadsheet decoding,
    local ranking) call this first. When the package is already installed on
    the executors the extra copy is harmless; otherwise a zip of it is added
    with ``addPyFile``, Spark's own mechanism for shipping code.
    """
    import importlib.util
    import pathlib
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = pathlib.Path(importlib.util.find_spec("ledgerloom").origin).parent
    fd, zpath = tempfile.mkstemp(prefix="ledgerloom-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(zpath, "w", zipfile.ZIP_DEFLATED) as zf:
        for f in pkg_dir.rglob("*.py"):
            zf.write(f, f.relative_to(pkg_dir.parent).as_posix())
    spark.sparkContext.addPyFile(zpath)
    _SHIPPED.add(app)
