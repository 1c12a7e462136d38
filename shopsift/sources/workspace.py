"""Folders for the tables a job writes, under the cluster's shared checkpoint folder.

Jobs that persist output (snapshots, published rankings, stream checkpoints)
take their root path as an argument.  When a job is run without one, it uses
a fresh folder under ``spark.checkpoint.dir``, which on a cluster names
storage every executor can reach.
"""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """The file system that ``path`` lies in, whatever its scheme, and the path in it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, found = hadoop_path(spark, path)
    return bool(fs.exists(found))


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, else its warehouse folder.

    Both name storage the whole cluster reads; the warehouse folder is where
    the catalog already keeps managed tables.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir", None)
    if not root:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir to storage all executors can reach")
    return str(root).rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job``."""
    return f"{shared_root(spark)}/shopsift/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored reliably, with its lineage cut.

    The rows are a compressed Parquet table in a new folder under
    :func:`shared_root`, which takes a fraction of the disk of a checkpoint and
    lets readers skip columns.  It survives the loss of executors, unlike a
    cache or a local checkpoint.
    """
    spark = df.sparkSession
    path = run_folder(spark, "materialized")
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
