"""Session settings every job relies on."""

from __future__ import annotations

from pyspark.sql import SparkSession


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the session options the jobs depend on.

    Times are UTC throughout, so the session time zone is UTC. Adaptive query
    execution stays on: it coalesces small shuffle partitions, splits skewed
    join partitions and turns joins against small runtime results into
    broadcast joins.
    """
    conf = spark.conf
    conf.set("spark.sql.session.timeZone", "UTC")
    conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    value = spark.sparkContext.getCheckpointDir()
    if value:
        return value
    try:
        return spark.conf.get("spark.checkpoint.dir")
    except Exception:
        return None


def warehouse_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir")


def stage_root(spark: SparkSession, output_dir: str | None = None) -> str:
    """Shared folder for the intermediate tables of a run.

    The cluster's checkpoint folder when the session names one; otherwise a
    ``_stage`` folder beside the published outputs. Either is visible to
    every executor, so a lost executor's work is recomputed from the stored
    table rather than from the whole lineage.
    """
    base = checkpoint_dir(spark)
    if base:
        return f"{base.rstrip('/')}/deskpulse-stage"
    root = output_dir or f"{warehouse_dir(spark).rstrip('/')}/deskpulse"
    return f"{root.rstrip('/')}/_stage"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, for any file system Hadoop knows (plain
    paths, ``file:`` URIs and cluster storage alike)."""
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def delete_path(spark: SparkSession, path: str) -> None:
    """Recursively delete ``path`` through Hadoop's file system API, so it
    works for local and cluster storage alike."""
    hpath, fs = _hadoop_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)
