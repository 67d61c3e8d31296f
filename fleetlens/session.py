"""Spark session settings the library relies on, and the shared work folder for staged tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC session time, adaptive execution (coalescing, skew-join
# splitting), dynamic partition overwrite so that writes replace only the dates they touch, and JSON
# objects that repeat a key (the last one counts).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the operators assume (UTC time zone, AQE, dynamic overwrite)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "fleetlens") -> SparkSession:
    """A single-machine session for development and tests; clusters bring their own session."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names a folder every executor can reach, and the library keeps its
    checkpoints and staged tables there; without it a job that writes raises an error. Only a local
    session without the setting gets a fresh folder of its own.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local[") and context.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="fleetlens-ckpt-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run of one job."""
    root = checkpoint_root(spark)
    return os.path.join(root.rstrip("/"), f"{purpose}-{uuid.uuid4().hex[:12]}")


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per session).

    Operators that run Python on executors (``mapInPandas``, ``applyInPandasWithState``) pickle
    functions by reference to this package. When the package is not installed on the executors,
    a zip of it is distributed with ``SparkContext.addPyFile``.
    """
    if spark.conf.get("fleetlens.package.shipped", "false") == "true":
        return
    import shutil
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    stage = tempfile.mkdtemp(prefix="fleetlens-pkg-")
    archive = shutil.make_archive(os.path.join(stage, "fleetlens"), "zip",
                                  root_dir=os.path.dirname(pkg_dir), base_dir="fleetlens")
    spark.sparkContext.addPyFile(archive)
    spark.conf.set("fleetlens.package.shipped", "true")
