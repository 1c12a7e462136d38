"""Which laptops are worth a look whatever the buyer cares about, and the best ones for weights chosen at query time."""

from __future__ import annotations

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsift.operators import dominance as D
from shopsift.operators.features import card_features
from shopsift.operators.scoring import with_component_scores
from shopsift.sources.tables import stock_cards

#: Features of which more is better, besides a lower price.
QUALITIES = ("disk_gb", "ram_gb", "screen_in", "cpu_tier", "gpu_score", "condition_factor")
#: Value of a million đồng, a gigabyte of disk, a gigabyte of memory, an inch, a CPU tier, a graphics point and a condition.
EVEN_WEIGHTS = MappingProxyType({"current_price": 1.0, "disk_gb": 0.01, "ram_gb": 0.5, "screen_in": 0.5, "cpu_tier": 1.0, "gpu_score": 1.0, "condition_factor": 5.0})


def priced_cards(cards: DataFrame) -> DataFrame:
    """Cards with a price, and what a buyer compares."""
    rows = with_component_scores(card_features(cards)).where("current_price is not null")
    return rows.select("snapshot_date", "card_id", "name", "current_price", *QUALITIES)


def comparison() -> Column:
    """A card's price, where lower is better, and its qualities as the coordinates of a point."""
    return D.point([-F.col("current_price").cast("double"), *QUALITIES])


def undominated_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's cards that no other card of the day beats, being no dearer, no worse in any quality and better in one."""
    cards = priced_cards(stock_cards(spark, tables_dir))
    best = D.rarely_beaten(cards, "snapshot_date", comparison()).select("snapshot_date", "point")
    return cards.withColumn("point", comparison()).join(best, ["snapshot_date", "point"], "left_semi").drop("point")


def picks_for_weights(spark: SparkSession, tables_dir: str, weights: Mapping[str, float] = EVEN_WEIGHTS, k: int = 10,
                      index: DataFrame | None = None) -> DataFrame:
    """Each day's ``k`` best offers for a buyer's own ``weights``, with the number of cards that make each offer.

    ``index`` is :func:`choice_index` for at least this ``k``, stored once and good for any weights.
    """
    points = choice_index(spark, tables_dir, k) if index is None else index
    names = ("current_price", *QUALITIES)
    # A price weight is the value of a million đồng.
    values = [weights.get(n, 0.0) / (1e6 if n == "current_price" else 1) for n in names]
    best = D.best_for_weights(points, "snapshot_date", values, k)
    known = lambda i: F.nullif(F.col("point")[i], F.lit(float("-inf")))
    return best.select("snapshot_date", "rank", "score", "copies", (-known(0)).cast("int").alias("current_price"), *[known(i + 1).alias(n) for i, n in enumerate(QUALITIES)])


def choice_index(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """All offers that can be among a day's ``k`` best for some weights: those that fewer than ``k`` cards beat."""
    return D.rarely_beaten(priced_cards(stock_cards(spark, tables_dir)), "snapshot_date", comparison(), k)
