"""From raw documents to token files: the stages that prepare a training corpus, in order.

Every stage takes the session, the documents that the stage before it kept and
the folder of the corpus tables, and returns documents with the same columns;
the last one returns where each document's tokens stand.  :func:`run` stores
each result as Parquet before the next stage reads it.

A null text counts as empty.  Texts are read whole, further columns are kept,
and no documents give no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopsift.llm import decontamination, mixing, near_copies, token_shards, toxicity
from shopsift.llm.tables import corpus_table, stored


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose text scores as toxic, by a model of the labelled documents.

    Each row is judged by its text alone, so repeated rows go or stay together.  Empty texts and rows without an id stay.
    """
    return toxicity.drop_toxic(spark, docs, sf_dir)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies.

    Of rows that repeat an id one stays.  Texts without words, and rows without an id, are in no group and stay.
    """
    return near_copies.keep_one_of_each(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold items of the benchmark table.

    Rows that share an id go if any of them holds an item; rows without an id stay.
    """
    return decontamination.drop_leaks(docs, corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats documents of smaller sources until the sources stand in their target weights.

    Every row stays at least once, and rows that share an id are repeated together.  A null source is one of its own.
    """
    return mixing.mix_sources(docs).select("row.*")


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Writes the token ids of all documents and returns each one's place in them.

    Documents stand in order of their ids, those without one first; each row has its own tokens, ties in order of the texts.
    An empty text has the end mark alone.
    """
    return token_shards.token_output(spark, docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_copies", remove_near_copies),
    ("decontamination", remove_benchmark),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline_{name}")
    return docs
