"""Session helpers: a ready-made session and a shared work folder.

Jobs that write intermediate or output tables place them under the folder the
cluster names in ``spark.checkpoint.dir``. On a local master without that
setting (a laptop, a test) a folder under the system temporary directory
stands in; on a cluster the setting is required, because executors could not
read each other's local files.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}
_MADE: set[str] = set()
_SHIPPED: set[str] = set()


def build_session(master: str = "local[*]", app_name: str = "stockpulse",
                  shuffle_partitions: int = 8, driver_memory: str = "8g",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        # Window stages are CPU-heavy for their size in bytes: keep coalesced
        # partitions small enough that they still spread over the cores.
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "64KB")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", driver_memory)
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare_session(spark)
    return spark


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on.

    Calendar dates of UTC timestamps are taken in the session time zone, so
    the session runs in UTC; other zones are applied explicitly per column.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    checkpoint_root(spark)
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per application.

    Pandas UDFs and broadcast models refer to the package's functions and
    classes by name; workers started elsewhere (other machines, another
    working directory) get a zipped copy through ``SparkContext.addPyFile``.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    handle, archive = tempfile.mkstemp(prefix="stockpulse-", suffix=".zip")
    os.close(handle)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Without that setting a local master uses a folder per user under the
    system temporary directory, so saved models are found again by later
    sessions on the same machine; any other master raises ``RuntimeError``.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or \
        spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return root or local_root(spark.sparkContext.master)


def local_root(master: str) -> str:
    """Folder that stands in for the shared one on a single machine."""
    if master != "local" and not master.startswith("local["):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all "
                           f"executors share; the master {master} has more than one machine")
    root = _LOCAL_FALLBACK.get("root")
    if root is None:
        root = os.path.join(tempfile.gettempdir(), f"stockpulse-{os.getuid()}")
        os.makedirs(root, exist_ok=True)
        _LOCAL_FALLBACK["root"] = root
    return root


def checkpoint_root(spark: SparkSession) -> str:
    """Checkpoint directory of the context, registered under the shared root."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    sc.setCheckpointDir(f"{shared_root(spark).rstrip('/')}/checkpoints")
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the shared root, unique to this call."""
    root = shared_root(spark).rstrip("/")
    path = f"{root}/work/{name}-{uuid.uuid4().hex[:12]}"
    _MADE.add(path)
    return path


def save_work(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Write ``df`` to a fresh work folder; return it read back, and the folder.

    Cuts the lineage like a checkpoint, survives lost executors, and keeps the
    columnar format, so later steps read only the columns they use.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def drop_work(spark: SparkSession, *paths: str) -> None:
    """Delete work folders made by ``work_path`` in this process."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    for path in paths:
        if path in _MADE:
            target = jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(conf).delete(target, True)
            _MADE.discard(path)


def drop_all_work(spark: SparkSession) -> None:
    """Delete every work folder this process made and still keeps.

    Call it when the results that read them have been stored or collected.
    """
    drop_work(spark, *_MADE)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so the path can be used with ``os``."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
