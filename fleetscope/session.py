"""Spark session set-up and the shared working folder for job outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from fleetscope import storage

# Session settings the jobs are written for: UTC everywhere, AQE on so that
# joins whose build side turns out small become broadcasts and skewed
# partitions are split at run time.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

OUTPUT_DIR_CONF = "spark.fleetscope.output.dir"


def build_session(master: str | None = None, app_name: str = "fleetscope",
                  conf: dict | None = None) -> SparkSession:
    """Create or return a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the setting is absent in a local session (tests, a laptop) a private
    folder is created and registered, so ``DataFrame.checkpoint`` works as
    well; on a cluster the setting is required.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            # A folder on the driver's disk would not be shared with the executors.
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="fleetscope-ckpt-")
        spark.sparkContext.setCheckpointDir(base)
        spark.conf.set("spark.checkpoint.dir", base)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base


def output_root(spark: SparkSession) -> str:
    """Root for job outputs: ``spark.fleetscope.output.dir`` or the checkpoint folder."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    return configured or storage.join(checkpoint_dir(spark), "fleetscope")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, uniquely named folder for one run of ``job``."""
    path = storage.join(output_root(spark), f"{job}-{uuid.uuid4().hex[:12]}")
    storage.makedirs(path)
    return path


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table under the shared output folder and return the table.

    Cuts the lineage: a later stage that loses an executor rereads the table
    instead of computing it again, and values that depend on the partitioning
    (generated ids) no longer change.
    """
    path = storage.join(output_root(df.sparkSession), "tables", f"{name}-{uuid.uuid4().hex[:12]}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED_CONF = "spark.fleetscope.pyfiles.shipped"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor-side Python workers.

    Jobs that run Python on the executors (``mapInArrow`` writers, user record
    steps) pickle functions of this package by reference.  The package is
    zipped once per session into the shared output folder and added with
    ``addPyFile``, as ``--py-files`` would do at submit time.
    """
    if spark.conf.get(_SHIPPED_CONF, "false") == "true":
        return
    import io
    import os
    import zipfile

    root = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    target = storage.join(output_root(spark), "_pyfiles", f"fleetscope-{uuid.uuid4().hex[:8]}.zip")
    storage.write_bytes(target, buf.getvalue())
    spark.sparkContext.addPyFile(target)
    spark.conf.set(_SHIPPED_CONF, "true")


def spread(df):
    """Give CPU-heavy per-row work at least one partition per core.

    A scan of few, large files can yield fewer partitions than there are
    cores.  Then rows are dealt round-robin to ``defaultParallelism``
    partitions; a plan that already has enough partitions (any large input)
    is returned unchanged, so no shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    # Partitions of the planned scan (planning only; no job runs).
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def sizing_conf(input_bytes: int, cores: int, partition_bytes: int = 128 << 20) -> dict:
    """Settings that keep each task's share of an input of ``input_bytes`` near ``partition_bytes``.

    Shuffle partitions follow the data (at least two per core), file splits
    and AQE's advisory size use the same target, and skewed partitions above
    four times the target are split at run time.  For 100 TB at 128 MiB this
    gives about 800,000 shuffle partitions before AQE coalesces small ones.
    """
    partitions = max(2 * cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
    }
