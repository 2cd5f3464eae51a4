"""Where jobs keep tables they write for reuse.

Written tables live under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), read from the session.  Only a local-mode session
without one gets a fresh temporary folder; a cluster session without one is
an error, because a machine-local folder would not survive executor loss.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


class SharedFolderError(RuntimeError):
    """The session names no shared folder for written tables."""


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables, setting a checkpoint dir only in local mode."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="refundlens-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir().rstrip("/")
    raise SharedFolderError("set spark.checkpoint.dir to a shared folder (HDFS, object store) for written tables")


def absolute(path: str) -> str:
    """A path that means the same everywhere: addresses of any file system stay, local paths become absolute."""
    return path if "://" in path or path.startswith("file:") else os.path.abspath(path)


_CODE_KEY: list[str] = []


def code_fingerprint() -> str:
    """A hash of this library's source, so written tables never outlive the code that wrote them."""
    if not _CODE_KEY:
        root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        h = hashlib.sha1()
        for folder, _dirs, files in sorted(os.walk(root)):
            for f in sorted(files):
                if f.endswith((".py", ".sql")):
                    with open(os.path.join(folder, f), "rb") as fh:
                        h.update(f.encode())
                        h.update(fh.read())
        _CODE_KEY.append(h.hexdigest()[:12])
    return _CODE_KEY[0]


def input_fingerprint(spark: SparkSession, paths: list[str], extra: str = "") -> str:
    """A key for a set of inputs and this code: paths, sizes and times of all their files, and the code hash.

    Spark lists the files, so the key follows changes on any storage.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths).select("path", "length", "modificationTime")
    state = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("*"))).first()
    return hashlib.sha1(repr((extra, code_fingerprint(), sorted(paths), tuple(state))).encode()).hexdigest()[:16]


def output_folder(spark: SparkSession, kind: str, source: str) -> str:
    """The folder under the shared folder where all runs of one job over one source publish their output."""
    return f"{shared_dir(spark)}/refundlens/{kind}/{hashlib.sha1(absolute(source).encode()).hexdigest()[:16]}"


def current_version(spark: SparkSession, folder: str) -> str | None:
    """Where the tables last published in ``folder`` are; None if nothing was published there."""
    try:
        last = spark.read.parquet(f"{folder}/manifest").orderBy(F.desc("version"), "path").limit(1).collect()
    except AnalysisException:
        return None
    return f"{folder}/{last[0]['path']}" if last else None


def publish(spark: SparkSession, folder: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a new version of ``folder``, then make it the current one.

    One line of the manifest replaces all tables of the earlier version at
    once.  Until then, and after a failure, readers see the earlier version.
    """
    folder = folder.rstrip("/")
    rows = spark.read.parquet(f"{folder}/manifest").agg(F.max("version")).first() if current_version(spark, folder) else None
    path = f"versions/{uuid.uuid4().hex}"
    write(f"{folder}/{path}")
    line = spark.createDataFrame([((rows[0] if rows else 0) + 1, path)], "version long, path string")
    line.coalesce(1).write.mode("append").parquet(f"{folder}/manifest")
    return f"{folder}/{path}"


# Output folders written by this process.  Only these may be replaced: a job
# never removes a folder it did not write in the same run.
_WRITTEN: set[str] = set()


def write_mode(path: str) -> str:
    """'overwrite' for a folder this run already wrote, else 'errorifexists'."""
    return "overwrite" if path.rstrip("/") in _WRITTEN else "errorifexists"


def remember(path: str) -> None:
    _WRITTEN.add(path.rstrip("/"))


def new_attempt(key_dir: str) -> str:
    """A fresh folder for one run's output under ``key_dir``."""
    return f"{key_dir.rstrip('/')}/attempt={uuid.uuid4().hex}"


def complete_attempt(spark: SparkSession, key_dir: str) -> str | None:
    """A finished earlier output under ``key_dir`` (one recorded by ``mark_complete``), if any."""
    try:
        done = spark.read.parquet(f"{key_dir.rstrip('/')}/complete").select("path").orderBy("path").limit(1)
        rows = done.collect()
    except AnalysisException:
        return None
    return rows[0]["path"] if rows else None


def mark_complete(spark: SparkSession, key_dir: str, path: str) -> None:
    """Record that the output at ``path`` was written in full (a new one-row marker folder)."""
    marker = f"{key_dir.rstrip('/')}/complete/attempt={uuid.uuid4().hex}"
    spark.range(1, numPartitions=1).select(F.lit(path).alias("path")).write.mode("errorifexists").parquet(marker)
