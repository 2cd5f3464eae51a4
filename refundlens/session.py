"""Make the library importable by the Python workers of a session.

Pandas-UDF stages (isolation forest, nearest-sample labelling, streaming
state) run library functions inside Python workers.  When the package is
not installed on the executors, ``ship_package`` zips it once per
SparkContext and adds it with ``SparkContext.addPyFile``, which distributes
the archive to every executor.
"""

from __future__ import annotations

import os
import sysconfig
import tempfile
import zipfile

from pyspark.sql import DataFrame, SparkSession

_SHIPPED: set[str] = set()

# Spark's setting that deletes the shuffle files of a query when it ends.
_DELETE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _package_dir() -> str:
    return os.path.dirname(os.path.abspath(__file__))


def _installed(path: str) -> bool:
    roots = {sysconfig.get_paths()[k] for k in ("purelib", "platlib")}
    return any(path.startswith(os.path.abspath(r) + os.sep) for r in roots)


def ship_package(spark: SparkSession) -> None:
    """Add this package to the session's executors unless already installed there."""
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg = _package_dir()
    if not _installed(pkg):
        folder = tempfile.mkdtemp(prefix="refundlens-pkg-")
        archive = os.path.join(folder, "refundlens.zip")
        parent = os.path.dirname(pkg)
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
            for root, _dirs, files in os.walk(pkg):
                if "__pycache__" in root:
                    continue
                for f in files:
                    if f.endswith((".py", ".sql")):
                        full = os.path.join(root, f)
                        zf.write(full, os.path.relpath(full, parent))
        sc.addPyFile(archive)
    _SHIPPED.add(key)


def parallelism(spark: SparkSession) -> int:
    """Task slots of the session: the partition count for CPU-bound stages.

    Stages whose work grows much faster than their input (distance joins,
    tree growth, per-row model scoring) are repartitioned to this many
    partitions explicitly, because adaptive execution sizes partitions by
    input bytes and would otherwise merge small inputs into one task.
    """
    return max(1, spark.sparkContext.defaultParallelism)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used for intermediate tables that later stages read several times.  A
    reliable checkpoint survives executor loss, and the plans built on it
    stay shallow, so planning cost does not grow over a session the way a
    growing set of cached plans would.  The files that its shuffles left on
    the executors' disks are deleted as soon as the table is written.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        from refundlens.sources.storage import shared_dir

        shared_dir(spark)
    before = spark.conf.get(_DELETE_SHUFFLES)
    spark.conf.set(_DELETE_SHUFFLES, "true")
    try:
        # A new plan, so that shuffles of an earlier or later use of ``df`` are left alone.
        return df.select("*").checkpoint(eager=True)
    finally:
        spark.conf.set(_DELETE_SHUFFLES, before)
