"""Session settings and the shared folder that jobs write state into."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "landlens") -> SparkSession:
    """A session with the settings the jobs are tuned for.

    AQE re-plans joins and coalesces shuffle partitions at run time; its
    skew-join handling splits hot keys such as the largest province.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job state.

    It is ``spark.checkpoint.dir`` (or the context's checkpoint folder).  A
    local session without one gets a fresh folder; a cluster session
    without one is an error, because a machine-local folder would be lost
    with its executor.
    """
    configured = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {_CHECKPOINT_KEY} to a shared folder before running jobs that keep state"
        )
    path = tempfile.mkdtemp(prefix="landlens-")
    spark.sparkContext.setCheckpointDir(path)
    spark.conf.set(_CHECKPOINT_KEY, path)
    return spark.sparkContext.getCheckpointDir() or path


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder name under the shared folder."""
    base = shared_dir(spark)
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a file: scheme for the local file system."""
    return path[len("file:"):] if path.startswith("file:") else path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through Hadoop's file system API."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_local_file(path: str) -> bool:
    return os.path.isabs(local_path(path))


_SHIPPED_KEY = "landlens.package.shipped"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per session.

    Jobs that run Python in tasks (HTML parsing, Unicode normalisation)
    pickle functions by reference to this package; executors get it as a
    zip through ``addPyFile``, as with ``--py-files``.
    """
    if spark.conf.get(_SHIPPED_KEY, "false") == "true":
        return
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(package_dir)
    out_dir = tempfile.mkdtemp(prefix="landlens-pkg-")
    archive = os.path.join(out_dir, "landlens.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_KEY, "true")
