"""Session construction and shared-storage helpers.

Jobs never create their own session; callers pass one in. `build_session` is the
configuration the command line and tests use: adaptive execution on, UTC session
time zone, Arrow transfer for the few Python stages, and the web UI off.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

#: By application id, which no later session repeats.
_local_roots: dict[str, str] = {}
_shipped: set[str] = set()


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "quarry", extra: dict | None = None) -> SparkSession:
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    On a cluster `spark.checkpoint.dir` must point at shared storage that every
    executor can read. It is read from the session; only where it is unset in a local
    run, as in tests, is a fresh folder created and remembered for the application.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or _local_roots.get(sc.applicationId)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        root = _local_roots[sc.applicationId] = tempfile.mkdtemp(prefix="quarry-checkpoints-")
    sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for intermediate tables."""
    return os.path.join(checkpoint_root(spark).rstrip("/"), f"{purpose}-{uuid.uuid4().hex}")


def ship_package(spark: SparkSession) -> None:
    """Makes this package importable on every executor's Python workers.

    Arrow and pandas stages unpickle functions defined in this package, so the
    workers need it on their path whatever directory the application started in.
    The package is zipped once per application and added with `addPyFile`.
    """
    sc = spark.sparkContext
    if sc.applicationId in _shipped:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="quarry-code-")
    archive = os.path.join(folder, "quarry.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _shipped.add(sc.applicationId)
