"""Mixing the sources of a corpus to target weights.

Each source's share of tokens is raised to an exponent between 0 (equal
weights) and 1 (shares as they are), found by bisection.  The weights then
become an order of reading: sources are cut into blocks, every pass over a
source reads its blocks in a new permutation, and the last pass ends where the
source's token budget does.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopsift.llm.tables import corpus_table, stored


def word_tokens(text: Column) -> Column:
    """Words of a text and one end mark, so that an empty or null text counts too."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(r"[^ \x09-\x0D]+")), F.lit(0)).cast("long") + 1


def bisect(good: Callable[[float], bool], steps: int = 20) -> float:
    """The largest exponent from 0 to 1, within ``2 ** -steps``, for which ``good`` holds; it holds at all smaller ones or at none."""
    if good(1.0):
        return 1.0
    low, high = 0.0, 1.0
    for _ in range(steps):
        middle = (low + high) / 2
        low, high = (middle, high) if good(middle) else (low, middle)
    return low


def exponent(shares: DataFrame, evenness: float, most_passes: float) -> float:
    """The exponent for ``shares`` (share): as close to 1 as ``evenness`` allows, or closer if ``most_passes`` needs it.

    ``evenness`` is the weights' entropy over its largest value.  The largest source is read once, so the passes over
    the smallest are its weight gain over the largest.  Every step sums the shares where they are.
    """
    ends = shares.agg(F.count("*").alias("n"), F.min("share").alias("least"), F.max("share").alias("most")).first()
    if ends.n < 2 or ends.least == ends.most:
        return 1.0

    def even(a: float) -> bool:
        power = F.pow("share", F.lit(a))
        r = shares.agg(F.sum(power).alias("z"), F.sum(power * F.log("share")).alias("s")).first()
        return math.log(r.z) - a * r.s / r.z >= evenness * math.log(ends.n)

    ratio = ends.most / ends.least
    fewest = 1 - bisect(lambda b: ratio ** b <= most_passes)
    return max(bisect(even), fewest)


def mix_sources(docs: DataFrame, evenness: float = 0.9, most_passes: float = 4.0, block_tokens: int = 1 << 18,
                most_blocks: int = 4096, seed: int = 17) -> DataFrame:
    """The reading order that mixes the sources of ``docs`` (doc_id, text, source).

    The largest source is read once and smaller ones at least once, so no document is left out; a source of
    ``passes`` 2.5 gives two rows for each document and a third for about half of them.  A null source is one of its
    own.  Rows that share a doc_id are read together.

    Returns ``row`` (the document with all its columns), ``source``, ``weight`` and ``passes`` of its source, ``pass``
    from 0, ``block``, and ``position`` from 0 to 1: sorted by it, every stretch holds the sources in their weights.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    place = F.xxhash64(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)), F.lit(seed))
    rows = docs.select(F.struct(*docs.columns).alias("row"), key.alias("key"), place.alias("place"), word_tokens(F.col("text")).alias("tokens"))

    # Cells are the finest blocks; a source uses as many blocks as its tokens fill.
    cell = F.pmod("place", F.lit(most_blocks))
    cells = stored(rows.groupBy("key", cell.alias("cell")).agg(F.sum("tokens").alias("tokens")), "source_cells")
    sizes = cells.groupBy("key").agg(F.sum("tokens").alias("source_tokens"))
    total = cells.agg(F.sum("tokens")).first()[0] or 1
    shares = stored(sizes.withColumn("share", F.col("source_tokens") / F.lit(total)).coalesce(1), "source_shares")
    a = exponent(shares, evenness, most_passes)
    norm, most = shares.agg(F.sum(F.pow("share", F.lit(a))), F.max("share")).first()
    sources = shares.select(
        "key", "source_tokens", (F.pow("share", F.lit(a)) / F.lit(norm or 1.0)).alias("weight"),
        F.greatest(F.lit(1.0), F.pow(F.col("share") / F.lit(most or 1.0), F.lit(a - 1))).alias("passes"),
        F.least(F.lit(most_blocks), F.ceil(F.col("source_tokens") / block_tokens)).alias("blocks"))

    earlier = Window.partitionBy("key", "pass").orderBy(F.xxhash64("key", "block", "pass", F.lit(seed)), "block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (cells.join(sources, "key").groupBy("key", F.pmod("cell", "blocks").alias("block"), "source_tokens", "weight", "passes", "blocks")
              .agg(F.sum("tokens").alias("block_tokens"))
              .withColumn("pass", F.explode(F.sequence(F.lit(0), F.ceil("passes").cast("int") - 1)))
              .withColumn("before", F.coalesce(F.sum("block_tokens").over(earlier), F.lit(0)))
              .withColumn("taken", ((F.col("passes") - F.col("pass")) * F.col("source_tokens") - F.col("before")) / F.col("block_tokens"))
              .where("taken > 0"))
    # A block that the budget cuts gives the documents whose place in the block comes before the cut.
    inside = (F.pmod(F.xxhash64("place", "pass"), F.lit(1 << 30)) / float(1 << 30)).alias("inside")
    source_blocks = sources.select("key", "blocks")
    dealt = (rows.drop("tokens").join(F.broadcast(source_blocks) if sources_fit(shares) else source_blocks, "key")
             .withColumn("block", F.pmod(F.pmod("place", F.lit(most_blocks)), "blocks")).drop("blocks"))
    read = dealt.join(blocks.drop("blocks"), ["key", "block"]).select("*", inside).where("inside < taken")
    position = (F.col("pass") * F.col("source_tokens") + F.col("before") + F.col("inside") * F.col("block_tokens")) / (F.col("passes") * F.col("source_tokens"))
    return read.select("row", F.when(F.col("key") != "", F.substring("key", 2, 1 << 30)).alias("source"), "weight", "passes", "pass", "block",
                       position.alias("position"))


def sources_fit(shares: DataFrame, most: int = 100_000) -> bool:
    """Whether the table of sources has so few rows that each task can hold it."""
    return shares.count() <= most


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reading order of all documents, mixed by source."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return mix_sources(docs).select("row.doc_id", "source", "weight", "passes", "pass", "block", "position")
