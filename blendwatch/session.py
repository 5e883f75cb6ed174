"""Session helpers: sensible settings, shipping the package to Python workers,
and lineage cuts that survive executor loss."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import DataFrame, SparkSession

_SHIPPED: set[str] = set()


def create_session(master: str | None = None, app: str = "blendwatch", **conf) -> SparkSession:
    """Build a session with adaptive execution on, UTC time, Arrow transfers
    and no web UI. Extra ``conf`` pairs override the
    defaults (use dotted keys with underscores in place of dots, or pass a
    dict through ``conf``)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        # MIN/MAX/COUNT over Parquet (the latest cycle) answered from footers.
        "spark.sql.parquet.aggregatePushdown": "true",
    }
    for key, value in defaults.items():
        builder = builder.config(key, value)
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def ship_package(spark: SparkSession) -> None:
    """Make ``blendwatch`` importable on every Python worker, whatever their
    working directory, by adding a zip of the package to the context once.
    Clusters whose executors already have the package installed (or that
    pass it with ``--py-files``) set ``spark.blendwatch.shipPackage=false``."""
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED or spark.conf.get("spark.blendwatch.shipPackage", "true").lower() == "false":
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="blendwatch-pkg-")
    zip_path = os.path.join(out_dir, "blendwatch.zip")
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            if "__pycache__" in root:
                continue
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    rel = os.path.relpath(full, os.path.dirname(pkg_dir))
                    zf.write(full, rel)
    sc.addPyFile(zip_path)
    _SHIPPED.add(key)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` so later steps do not replay its whole plan.

    The rows are persisted first, so the plan runs once; with a shared
    checkpoint folder they are then written there by a reliable
    ``checkpoint()`` that survives executor loss. Without one the persisted
    rows are kept and Spark can still recompute lost blocks from lineage.
    """
    from pyspark import StorageLevel

    spark = df.sparkSession
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    folder = checkpoint_dir(spark)
    if folder:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(folder)
        out = kept.checkpoint(eager=True)
        kept.unpersist()
        return out
    kept.count()
    return kept


def fit_partitions(spark: SparkSession) -> int:
    """Partitions for stages whose tasks are CPU-heavy but whose data is small
    (model fits): one per core at least, so adaptive execution's size-based
    coalescing cannot serialise them into a single task."""
    sc = spark.sparkContext
    return max(sc.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions", "8")))
