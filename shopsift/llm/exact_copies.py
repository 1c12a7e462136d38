"""Exact deduplication: frequent texts are settled by a broadcast table, the rest by one shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopsift.llm.tables import corpus_table, stored


def mark_copies(docs: DataFrame, frequent: int = 1000, counters: int = 16384) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text), telling which row of its group of equal texts stays.

    Texts are equal when they match after every run of spaces, tabs and line
    breaks is replaced by one space; null counts as empty.  The row with the
    smallest doc_id stays; null ids come last, and of rows that repeat an id one stays.

    A frequent-items sketch (the Misra-Gries counters) over all digests names
    up to ``frequent`` candidates.  Exact counts verify them, and the verified
    groups, at most ``frequent`` rows, are broadcast: their copies are marked
    where they are read.  What is left has no large group and is dealt by digest.
    """
    text = F.regexp_replace(F.coalesce(F.col("text").cast("string"), F.lit("")), r"[ \x09-\x0D]+", " ")
    rows = stored(docs.select(F.col("doc_id").cast("long"), F.sha2(text, 256).alias("text_sha256"))
                  .withColumn("row", F.monotonically_increasing_id()), "text_digests")
    key = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "row")
    group = [F.min(key).alias("stays"), F.count("*").alias("group_size")]

    sketch = rows.agg(F.expr(f"approx_top_k(text_sha256, {int(frequent)}, {int(counters)})").alias("top"))
    candidates = sketch.select(F.explode("top.item").alias("text_sha256"))
    large = (rows.join(F.broadcast(candidates), "text_sha256", "left_semi").groupBy("text_sha256").agg(*group)
             .where("group_size > 1"))
    large = stored(large.coalesce(1), "frequent_texts")

    settled = rows.join(F.broadcast(large), "text_sha256")
    same = Window.partitionBy("text_sha256")
    others = (rows.join(F.broadcast(large), "text_sha256", "left_anti")
              .select("*", F.min(key).over(same).alias("stays"), F.count("*").over(same).alias("group_size")))
    return settled.unionByName(others).select(
        "doc_id", F.col("stays.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("stays.row")).alias("kept"), "text_sha256")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Marks the exact copies among all documents."""
    return mark_copies(corpus_table(spark, tables_dir, "documents"))
