"""Where jobs keep what they store, and how lineage is cut.

Everything the library writes goes below the shared folder the cluster names
in ``spark.checkpoint.dir``, in one fresh folder per process run, so no job
ever deletes or overwrites a path it did not create itself in the same run.
A session without that setting gets one only when it runs in local mode
(tests, a laptop); a cluster must name a shared folder.
"""

from __future__ import annotations

import os
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

_lock = threading.Lock()
_run_ids: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set on the SparkContext."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="tillroll-checkpoints-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def run_dir(spark: SparkSession) -> str:
    """A folder owned by this process run, below the shared folder."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or shared_dir(spark)
    app = spark.sparkContext.applicationId
    with _lock:
        if app not in _run_ids:
            _run_ids[app] = uuid.uuid4().hex[:12]
        run_id = _run_ids[app]
    return _join(root, f"tillroll-run-{run_id}")


def published_path(spark: SparkSession, *parts: str) -> str:
    """Path below the folder of published tables, which is the same in every run with the same shared folder."""
    return _join(spark.conf.get(CHECKPOINT_CONF, None) or shared_dir(spark), "tillroll-published", *parts)


def output_path(spark: SparkSession, *parts: str) -> str:
    """Path of a stored table or state folder inside this run's folder."""
    return _join(run_dir(spark), *parts)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise df in the shared checkpoint folder (reliable, survives lost executors)."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in any store that Spark can reach."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(at)


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Put a small text file in the place of another in one step, so that readers see the old one or the new one."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    target = hadoop.Path(path)
    draft = hadoop.Path(f"{path}-{uuid.uuid4().hex[:12]}")
    out = target.getFileSystem(conf).create(draft)
    out.write(bytearray(text.encode()))
    out.close()
    overwrite = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    overwrite[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(draft.toUri(), conf).rename(draft, target, overwrite)


def remove_path(spark: SparkSession, path: str) -> None:
    """Remove a file or folder; only for those that this run has made."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(at, True)


def _join(root: str, *parts: str) -> str:
    if "://" in root:
        return "/".join([root.rstrip("/"), *parts])
    return os.path.join(root, *parts)
