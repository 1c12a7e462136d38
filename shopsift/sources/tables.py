"""Reading the service's input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Tables with fewer splits, which hold a gigabyte or two at most, are spread over the cores.
FEW_SPLITS = 16


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def table_splits(spark: SparkSession, tables_dir: str, name: str) -> int:
    """The number of parts in which a table is read; it grows with the table."""
    return spark.read.parquet(table_path(tables_dir, name)).rdd.getNumPartitions()


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``<tables_dir>/<name>.parquet``; columns and filters are pushed into the scan.

    A table of a few splits is spread round-robin right after the scan, so
    the per-row feature work that follows uses more cores.  Larger tables are
    read as they are, without an extra exchange.
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < min(cores, FEW_SPLITS):
        df = df.repartition(cores)
    return df


def listing_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listing_cards")


def shop_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "shop_pages")


def crawl_triggers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "crawl_triggers")


def snapshot_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "snapshot_notices")


def category_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "category_requests")


def stock_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stock_cards")
