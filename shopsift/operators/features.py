"""Card rows to typed laptop features, as one chain of native projections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsift import rules
from shopsift.functions import specs as S
from shopsift.functions import text as T

# Columns that identify a card row (repeated deliveries share them).
CARD_KEY = ("crawl_id", "page_url", "card_pos")

FEATURE_COLUMNS = (
    "old_price", "current_price", "item_condition", "disk_gb", "ram_gb",
    "cpu_vendor", "cpu_tier", "gpu_class", "screen_in", "brand", "cpu_model",
    "cpu_gen", "cpu_suffix",
)


def with_specs(cards: DataFrame, rows_col: str = "spec_rows", out: str = "specs") -> DataFrame:
    """Add the spec map of each card (later duplicate keys win)."""
    return cards.withColumn(out, S.spec_map(rows_col))


def with_spec_texts(df: DataFrame, specs_col: str = "specs",
                    columns: Sequence[tuple[str, str]] = rules.DEFAULT_SPEC_COLUMNS) -> DataFrame:
    """Add one string column per spec key, NULL where the card lacks the key."""
    return df.withColumns({out: S.spec_value(specs_col, key) for key, out in columns})


def with_features(df: DataFrame) -> DataFrame:
    """Add every derived feature to rows holding name, price texts and spec texts.

    Needs ``name``, ``old_price_text``, ``current_price_text``, ``cpu_text``,
    ``ram_text``, ``disk_text``, ``gpu_text`` and ``screen_text``.  The CPU
    spec feeds vendor and tier only; the model always comes from the title.
    """
    vendor, tier = T.cpu_vendor_tier("cpu_text", "name")
    df = df.withColumns({
        "old_price": T.price_value("old_price_text"),
        "current_price": T.price_value("current_price_text"),
        "item_condition": T.keyword_label("name", rules.CONDITION_RULES, rules.CONDITION_DEFAULT),
        "disk_gb": T.capacity_gb("disk_text"),
        "ram_gb": T.capacity_gb("ram_text"),
        "cpu_vendor": vendor,
        "cpu_tier": tier,
        "gpu_class": T.keyword_label("gpu_text", rules.GPU_RULES, rules.GPU_DEFAULT),
        "screen_in": T.first_number("screen_text"),
        "brand": T.keyword_label("name", rules.BRAND_RULES, None),
        "cpu_model": T.cpu_model("name"),
    })
    return df.withColumns({
        "cpu_gen": T.cpu_generation("cpu_model"),
        "cpu_suffix": T.cpu_suffix("cpu_model"),
    })


def card_features(cards: DataFrame) -> DataFrame:
    """Spec map, spec texts and features for raw card rows with ``spec_rows``."""
    return with_features(with_spec_texts(with_specs(cards)))
