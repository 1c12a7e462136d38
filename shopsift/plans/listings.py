"""Per-card jobs: spec maps, typed features, component and profile scores.

Each job reads the ``listing_cards`` table of ``tables_dir`` and returns one
row per card row (re-delivered copies kept), identified by crawl_id,
page_url and card_pos, so any feature can be inspected on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsift import rules
from shopsift.functions import specs as S
from shopsift.functions import text as T
from shopsift.operators import features as FE
from shopsift.operators import scoring as SC
from shopsift.plans.reference_sql import FEATURES_CTE, PROFILES_CTE, SCORES_CTE, TITLE_CPU_RE
from shopsift.sources.tables import listing_cards

KEY = list(FE.CARD_KEY)


def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.card_features(listing_cards(spark, tables_dir))


def card_specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spec map of every card row and how many spec rows held no value."""
    cards = listing_cards(spark, tables_dir)
    return cards.select(*KEY, S.spec_map("spec_rows").alias("specs"),
                        S.dropped_rows("spec_rows").alias("n_dropped"))


def price_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both price texts as whole-number prices (NULL when unreadable or too large)."""
    cards = listing_cards(spark, tables_dir)
    return cards.select(*KEY, "old_price_text", "current_price_text",
                        T.price_value("old_price_text").alias("old_price"),
                        T.price_value("current_price_text").alias("current_price"))


def item_condition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New, outlet or unknown condition, from the title's tag."""
    cards = listing_cards(spark, tables_dir)
    return cards.select(*KEY, "name", T.keyword_label(
        "name", rules.CONDITION_RULES, rules.CONDITION_DEFAULT).alias("item_condition"))


def _spec_feature(spark: SparkSession, tables_dir: str, key: str, text_col: str, out: str, expr):
    cards = listing_cards(spark, tables_dir)
    with_text = cards.select(*KEY, S.spec_value(S.spec_map("spec_rows"), key).alias(text_col))
    return with_text.select(*KEY, text_col, expr(text_col).alias(out))


def disk_capacity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disk size in GB from the disk spec."""
    return _spec_feature(spark, tables_dir, rules.SPEC_DISK, "disk_text", "disk_gb", T.capacity_gb)


def ram_capacity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Memory size in GB from the RAM spec."""
    return _spec_feature(spark, tables_dir, rules.SPEC_RAM, "ram_text", "ram_gb", T.capacity_gb)


def gpu_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Graphics class (RTX, GTX, AMD or default) from the graphics spec."""
    return _spec_feature(spark, tables_dir, rules.SPEC_GPU, "gpu_text", "gpu_class",
                         lambda c: T.keyword_label(c, rules.GPU_RULES, rules.GPU_DEFAULT))


def screen_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display size as the first number of the display spec."""
    return _spec_feature(spark, tables_dir, rules.SPEC_SCREEN, "screen_text", "screen_in",
                         T.first_number)


def cpu_vendor_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CPU vendor and series number from the CPU spec, or the title without one."""
    cards = listing_cards(spark, tables_dir)
    with_text = cards.select(*KEY, "name",
                             S.spec_value(S.spec_map("spec_rows"), rules.SPEC_CPU).alias("cpu_text"))
    vendor, tier = T.cpu_vendor_tier("cpu_text", "name")
    return with_text.select(*KEY, "cpu_text", "name", vendor.alias("cpu_vendor"),
                            tier.alias("cpu_tier"))


def brand_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brand from ordered title keywords; NULL when none matches."""
    cards = listing_cards(spark, tables_dir)
    return cards.select(*KEY, "name", T.keyword_label("name", rules.BRAND_RULES).alias("brand"))


def cpu_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CPU model cut out of the title."""
    cards = listing_cards(spark, tables_dir)
    return cards.select(*KEY, "name", T.cpu_model("name").alias("cpu_model"))


def cpu_generation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CPU generation read at a fixed offset from the model's end."""
    cards = listing_cards(spark, tables_dir).select(*KEY, T.cpu_model("name").alias("cpu_model"))
    return cards.select(*KEY, "cpu_model", T.cpu_generation("cpu_model").alias("cpu_gen"))


def cpu_suffix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CPU power-class suffix of the model."""
    cards = listing_cards(spark, tables_dir).select(*KEY, T.cpu_model("name").alias("cpu_model"))
    return cards.select(*KEY, "cpu_model", T.cpu_suffix("cpu_model").alias("cpu_suffix"))


def image_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Image paths made absolute against the shop origin."""
    cards = listing_cards(spark, tables_dir)
    return cards.select(*KEY, "image", T.image_url("image").alias("image_abs"))


def price_display(spark: SparkSession, tables_dir: str, separator: str = ",") -> DataFrame:
    """Current price grouped in thousands for display, e.g. ``24,000,000đ``."""
    cards = listing_cards(spark, tables_dir).select(
        *KEY, T.price_value("current_price_text").alias("current_price"))
    return cards.select(*KEY, "current_price",
                        T.price_text("current_price", separator).alias("price_text"))


def listing_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every card row with all typed laptop features."""
    return _features(spark, tables_dir).select(
        "snapshot_file", *KEY, "name", *FE.FEATURE_COLUMNS)


def component_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CPU, GPU and condition component scores of every card row."""
    return SC.with_component_scores(_features(spark, tables_dir)).select(
        *KEY, "gpu_score", "cpu_score", "condition_factor")


def profile_cpu_multiplier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CPU multiplier each usage profile applies to a card's CPU suffix."""
    feats = _features(spark, tables_dir).select(*KEY, "cpu_suffix")
    return SC.with_profiles(feats).select(*KEY, "category", "multiplier")


def profile_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every card row paired with each usage profile's seven weights."""
    cards = listing_cards(spark, tables_dir).select(*KEY)
    return SC.with_profiles(cards, with_multiplier=False).select(
        *KEY, "category", *rules.WEIGHT_NAMES)


def listing_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four usage-profile scores of every card row, one row per category."""
    return SC.with_scores(_features(spark, tables_dir)).select(
        "snapshot_file", *KEY, "name", "category", "score")


def cpu_spec_title_conflict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card rows whose CPU spec names another series number than the title."""
    cards = listing_cards(spark, tables_dir).select(
        *KEY, "name", S.spec_value(S.spec_map("spec_rows"), rules.SPEC_CPU).alias("cpu_text"))
    _, spec_tier = T.cpu_vendor_tier("cpu_text", "name")
    tiers = cards.select(*KEY, "name", "cpu_text",
                         F.when(F.col("cpu_text").isNotNull(), spec_tier).alias("spec_tier"),
                         T.title_tier("name").alias("title_tier"))
    return tiers.where(F.col("spec_tier").isNotNull() & F.col("title_tier").isNotNull()
                       & (F.col("spec_tier") != F.col("title_tier")))


_K = "crawl_id, page_url, card_pos"

CARD_SPECS_SQL = f"""
WITH _pc AS (
  SELECT *, list_transform(coalesce(spec_rows, []::VARCHAR[]), lambda r: string_split(r, chr(10))) AS _all
  FROM listing_cards
), _ok AS (
  SELECT *, list_filter(_all, lambda p: len(p) >= 3) AS _pieces FROM _pc
)
SELECT {_K},
  map_from_entries(list_filter(
    list_transform(_pieces, lambda p, i: {{'key': p[2], 'value': p[3], 'i': i}}),
    lambda e: NOT list_bool_or(list_transform(_pieces, lambda q, j: j > e.i AND q[2] = e.key))
  ).list_transform(lambda e: {{'key': e.key, 'value': e.value}})) AS specs,
  CAST(len(list_filter(_all, lambda p: coalesce(len(p), -1) < 3)) AS INTEGER) AS n_dropped
FROM _ok
"""

PRICE_CLEAN_SQL = f"""
WITH {FEATURES_CTE}
SELECT {_K}, old_price_text, current_price_text, old_price, current_price FROM feat
"""

ITEM_CONDITION_SQL = f"WITH {FEATURES_CTE}\nSELECT {_K}, name, item_condition FROM feat"
DISK_CAPACITY_SQL = f"WITH {FEATURES_CTE}\nSELECT {_K}, disk_text, disk_gb FROM feat"
RAM_CAPACITY_SQL = f"WITH {FEATURES_CTE}\nSELECT {_K}, ram_text, ram_gb FROM feat"
CPU_VENDOR_TIER_SQL = f"WITH {FEATURES_CTE}\nSELECT {_K}, cpu_text, name, cpu_vendor, cpu_tier FROM feat"
GPU_CLASS_SQL = f"WITH {FEATURES_CTE}\nSELECT {_K}, gpu_text, gpu_class FROM feat"
SCREEN_SIZE_SQL = f"WITH {FEATURES_CTE}\nSELECT {_K}, screen_text, screen_in FROM feat"
BRAND_LABEL_SQL = f"WITH {FEATURES_CTE}\nSELECT {_K}, name, brand FROM feat"
CPU_MODEL_SQL = f"WITH {FEATURES_CTE}\nSELECT {_K}, name, cpu_model FROM feat"
CPU_GENERATION_SQL = f"WITH {FEATURES_CTE}\nSELECT {_K}, cpu_model, cpu_gen FROM feat"
CPU_SUFFIX_SQL = f"WITH {FEATURES_CTE}\nSELECT {_K}, cpu_model, cpu_suffix FROM feat"

IMAGE_URL_SQL = f"""
SELECT {_K}, image,
  CASE WHEN strpos(image, 'https://shop.example') > 0 THEN image
       ELSE 'https://shop.example' || image END AS image_abs
FROM listing_cards
"""

PRICE_DISPLAY_SQL = f"""
WITH {FEATURES_CTE}
SELECT {_K}, current_price,
  CASE WHEN current_price IS NOT NULL THEN format('{{:,}}', current_price) || 'đ' END AS price_text
FROM feat
"""

LISTING_FEATURES_SQL = f"""
WITH {FEATURES_CTE}
SELECT snapshot_file, {_K}, name, old_price, current_price, item_condition, disk_gb, ram_gb,
       cpu_vendor, cpu_tier, gpu_class, screen_in, brand, cpu_model, cpu_gen, cpu_suffix
FROM feat
"""

COMPONENT_SCORES_SQL = f"""
WITH {SCORES_CTE}
SELECT {_K}, gpu_score, cpu_score, condition_factor FROM _comp
"""

PROFILE_CPU_MULTIPLIER_SQL = f"""
WITH {SCORES_CTE}
SELECT {_K}, category, multiplier FROM scored
"""

PROFILE_WEIGHTS_SQL = f"""
WITH {PROFILES_CTE}
SELECT {_K}, category, w_disk::DOUBLE AS w_disk, w_ram::DOUBLE AS w_ram,
       w_screen::DOUBLE AS w_screen, w_price::DOUBLE AS w_price,
       w_discount::DOUBLE AS w_discount, w_cpu::DOUBLE AS w_cpu, w_gpu::DOUBLE AS w_gpu
FROM listing_cards CROSS JOIN _prof
"""

LISTING_SCORES_SQL = f"""
WITH {SCORES_CTE}
SELECT snapshot_file, {_K}, name, category, score FROM scored
"""

CPU_SPEC_TITLE_CONFLICT_SQL = f"""
WITH {FEATURES_CTE}, _t AS (
  SELECT *, CASE WHEN cpu_text IS NOT NULL THEN cpu_tier END AS spec_tier,
         TRY_CAST(regexp_extract(name, '{TITLE_CPU_RE}', 2) AS INTEGER) AS title_tier
  FROM feat
)
SELECT {_K}, name, cpu_text, spec_tier, title_tier FROM _t
WHERE spec_tier IS NOT NULL AND title_tier IS NOT NULL AND spec_tier <> title_tier
"""
