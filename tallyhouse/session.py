"""Session settings and the shared working folder.

Jobs that write (versioned tables, streaming checkpoints, landing tables) keep their files under the
folder the cluster names in ``spark.checkpoint.dir``. On a local master without that setting a
private temporary folder is created once per SparkContext, which is what tests and laptops need;
on a cluster the setting is required, because a machine-local folder would not be shared.
"""

from __future__ import annotations

import fcntl
import hashlib
import os
import tempfile
import threading
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

_LOCK = threading.Lock()
_LOCK_WRITERS = threading.RLock()
# Folders that this application has locked; only the thread with the writer lock touches it.
_HELD: set[str] = set()
# Version of the on-disk layout of job state; a new layout never reads state written by an old one.
STATE_LAYOUT = "v4"
_LOCAL_DIRS: dict[str, str] = {}


def build_session(app_name: str = "tallyhouse", master: str | None = None,
                  shuffle_partitions: int | None = None, max_partition_bytes: str | None = None,
                  advisory_partition_bytes: str | None = None) -> SparkSession:
    """A session with the settings every job here assumes: UTC, adaptive execution, zstd Parquet.

    On a large cluster pass ``shuffle_partitions`` sized for the largest shuffle (its bytes over
    ``advisory_partition_bytes``, e.g. "256m"); adaptive execution then coalesces the small ones.
    ``max_partition_bytes`` (e.g. "512m") sets how much of a file one scan task reads.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.parquet.compression.codec", "zstd")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if max_partition_bytes:
        builder = builder.config("spark.sql.files.maxPartitionBytes", max_partition_bytes)
    if advisory_partition_bytes:
        builder = builder.config("spark.sql.adaptive.advisoryPartitionSizeInBytes", advisory_partition_bytes)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job state: ``spark.checkpoint.dir``, or a private folder on a local master."""
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
    app_id = spark.sparkContext.applicationId
    with _LOCK:
        if app_id not in _LOCAL_DIRS:
            folder = tempfile.mkdtemp(prefix="tallyhouse-")
            spark.sparkContext.setCheckpointDir(os.path.join(folder, "checkpoints"))
            _LOCAL_DIRS[app_id] = folder
        return _LOCAL_DIRS[app_id]


def state_dir(spark: SparkSession, purpose: str, source: str) -> str:
    """A stable folder for one job's state over one input folder.

    The same job over the same input always gets the same folder, so a rerun or a restart resumes
    where the previous run stopped instead of loading anything twice.
    """
    # An address such as s3a://... is already complete; a relative path means the current folder.
    place = source.rstrip("/") if "://" in source else os.path.abspath(source)
    key = hashlib.sha1(place.encode("utf-8")).hexdigest()[:16]
    return f"{shared_dir(spark)}/tallyhouse/{STATE_LAYOUT}/{purpose}/{key}"


def job_lock() -> AbstractContextManager:
    """Serialises writers inside one application; a scheduler keeps one application at a time."""
    return _LOCK_WRITERS


@contextmanager
def state_lock(folder: str) -> Iterator[None]:
    """Hold the writer lock of one job's state folder.

    Inside one application this is the shared writer lock. When the folder is on the local file
    system, an advisory lock file beside it also keeps other processes on the machine out, so two
    runs of the same job never write the same state at once; on shared cluster storage the
    scheduler runs one application at a time. A folder may be locked again while it is held.
    """
    with _LOCK_WRITERS:
        if folder in _HELD:
            yield
            return
        local = folder[len("file:"):] if folder.startswith("file:") else folder
        if "://" in local or not local.startswith("/"):
            yield
            return
        local = "/" + local.lstrip("/")
        os.makedirs(os.path.dirname(local), exist_ok=True)
        with open(local + ".lock", "a") as handle:
            fcntl.flock(handle, fcntl.LOCK_EX)
            _HELD.add(folder)
            try:
                yield
            finally:
                _HELD.remove(folder)
                fcntl.flock(handle, fcntl.LOCK_UN)
