"""Reading corpus tables and storing intermediate steps in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopsift.sources.tables import table_path
from shopsift.sources.workspace import run_folder


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``<tables_dir>/<name>.parquet`` as stored, without an added exchange."""
    return spark.read.parquet(table_path(tables_dir, name))


def stored(df: DataFrame, step: str) -> DataFrame:
    """``df`` written once as Parquet under the shared folder and read back.

    Later readers see one fixed set of rows, and a lost executor costs a
    re-read instead of a recomputation.
    """
    spark = df.sparkSession
    path = run_folder(spark, step)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
