"""Session settings and shared storage locations.

Jobs that cut lineage or persist artifacts (models, written tables, stream
checkpoints) write below the folder named by ``spark.checkpoint.dir``, which on
a cluster must be shared storage. Only a local-mode session without that
setting gets a private temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Callable, Sequence
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "dockcast", master: str | None = None, **conf) -> SparkSession:
    """A session with the settings the jobs are designed for (AQE on, UTC, no UI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for k, v in defaults.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset and the
    session runs in local mode, a new private folder is created and recorded
    in the session; on a cluster the setting is required.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder for this cluster")
        # Local mode only: a stable per-user folder, so trained models are reused
        # across sessions on this machine.
        root = os.path.join(tempfile.gettempdir(), f"dockcast-{os.getuid()}")
        os.makedirs(root, exist_ok=True)
        spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the checkpoint root for one run of a job."""
    return os.path.join(checkpoint_root(spark), purpose, uuid.uuid4().hex)


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` as written to a new folder of shared storage."""
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store_dir(spark: SparkSession, purpose: str, key: str) -> str:
    """A stable folder below the checkpoint root, addressed by a content key."""
    return os.path.join(checkpoint_root(spark), purpose, key)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


def file_signatures(spark: SparkSession, path: str) -> list[str]:
    """'relative path:size:modification time' of every file below ``path``."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    base = str(fs.makeQualified(p).toString())
    out = []
    it = fs.listFiles(p, True)
    while it.hasNext():
        st = it.next()
        full = str(st.getPath().toString())
        out.append(f"{full[len(base):]}:{st.getLen()}:{st.getModificationTime()}")
    return sorted(out)


def input_key(spark: SparkSession, paths: Sequence[str], settings: object) -> str:
    """A key for results kept in storage: the input files' names, sizes and times, and the settings."""
    parts = [repr(settings)] + [f"{p}/{x}" for p in paths for x in file_signatures(spark, p)]
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()[:24]


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Writes a small completion marker folder at ``path``."""
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def each_at_once(spark: SparkSession, work: Callable, items: Sequence) -> list:
    """``work`` of every item, in order, a few at a time: short Spark jobs of one leave cores to the others."""
    if not items:
        return []
    with ThreadPool(min(len(items), 5)) as pool:
        return pool.map(inheritable_thread_target(spark)(work), items, chunksize=1)
