"""Component scores and the weighted usage-profile scores.

All profiles are scored in one pass: each listing row is paired with every
profile through ``inline`` over a literal array, so a new profile is data, not
another scan of the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsift import rules
from shopsift.functions.text import contains_any


def gpu_score(gpu_class: Column | str = "gpu_class") -> Column:
    c = F.col(gpu_class) if isinstance(gpu_class, str) else gpu_class
    expr = None
    for cls, pts in rules.GPU_POINTS:
        expr = F.when(c == cls, F.lit(pts)) if expr is None else expr.when(c == cls, F.lit(pts))
    return expr.otherwise(F.lit(rules.GPU_POINTS_DEFAULT)).cast("int")


def cpu_score(model: str = "cpu_model", vendor: str = "cpu_vendor", tier: str = "cpu_tier",
              gen: str = "cpu_gen") -> Column:
    """Tier plus 8 for clock-speed models, tier plus generation (plus 4 for Ryzen) otherwise."""
    t = F.col(tier).cast("bigint")
    g = F.col(gen).cast("bigint")
    return (F.when(F.col(model).contains("GHz"), t + 8)
            .when(F.col(vendor) == "Ryzen", t + g + 4)
            .otherwise(t + g))


def condition_factor(item_condition: str = "item_condition") -> Column:
    c = F.col(item_condition)
    expr = None
    for cond, factor in rules.CONDITION_FACTORS:
        expr = F.when(c == cond, F.lit(factor)) if expr is None else expr.when(c == cond, F.lit(factor))
    return expr.otherwise(F.lit(rules.CONDITION_FACTOR_DEFAULT))


def with_component_scores(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "gpu_score": gpu_score(),
        "cpu_score": cpu_score(),
        "condition_factor": condition_factor(),
    })


def suffix_multiplier(p: rules.Profile, suffix: Column | str = "cpu_suffix") -> Column:
    """CPU multiplier ``p`` gives a suffix; NULL suffix matches no rule."""
    s = F.col(suffix) if isinstance(suffix, str) else suffix
    expr = None
    for rule in p.suffix_rules:
        cond = contains_any(s, rule.letters)
        expr = F.when(cond, F.lit(rule.multiplier)) if expr is None else expr.when(cond, F.lit(rule.multiplier))
    if expr is None:
        return F.lit(float(p.suffix_default))
    return expr.otherwise(F.lit(float(p.suffix_default)))


def with_profiles(df: DataFrame, profiles: Sequence[rules.Profile] = rules.PROFILES,
                  with_multiplier: bool = True) -> DataFrame:
    """One row per input row and profile, with ``category``, the weights and the multiplier."""
    structs = []
    for p in profiles:
        fields = [F.lit(p.category).alias("category")]
        fields += [F.lit(float(w)).alias(n) for n, w in zip(rules.WEIGHT_NAMES, p.weights)]
        if with_multiplier:
            fields.append(suffix_multiplier(p).alias("multiplier"))
        structs.append(F.struct(*fields))
    return df.select("*", F.inline(F.array(*structs)))


def profile_score(without: str | None = None) -> Column:
    """Weighted score of a row holding features, component scores, weights and multiplier.

    Terms are added in a fixed order in double arithmetic; any NULL term makes
    the score NULL.  The weight named ``without`` counts as 0.
    """
    def c(name: str) -> Column:
        return F.lit(0.0) if name == without else F.col(name)

    return c("condition_factor") * (
        c("disk_gb") / rules.DISK_SCALE * c("w_disk")
        + c("ram_gb") / rules.RAM_SCALE * c("w_ram")
        + c("screen_in") / rules.SCREEN_SCALE * c("w_screen")
        - c("current_price") / rules.PRICE_SCALE * c("w_price")
        + (c("old_price") - c("current_price")) / rules.PRICE_SCALE * c("w_discount")
        + c("cpu_score") * c("multiplier") * c("w_cpu")
        + c("gpu_score") * c("w_gpu"))


def with_scores(features: DataFrame, profiles: Sequence[rules.Profile] = rules.PROFILES,
                keep_weights: bool = False) -> DataFrame:
    """Four (or ``len(profiles)``) scored rows per feature row, column ``score``."""
    scored = with_profiles(with_component_scores(features), profiles).withColumn("score", profile_score())
    if keep_weights:
        return scored
    return scored.drop(*rules.WEIGHT_NAMES)


def with_category_scores(features: DataFrame, profiles: Sequence[rules.Profile] = rules.PROFILES) -> DataFrame:
    """One row per feature row, with a score column for each category."""
    rows = with_component_scores(features)
    for p in profiles:
        weights = {n: F.lit(float(w)) for n, w in zip(rules.WEIGHT_NAMES, p.weights, strict=True)}
        rows = rows.withColumns({**weights, "multiplier": suffix_multiplier(p)}).withColumn(p.category, profile_score())
    return rows.drop(*rules.WEIGHT_NAMES, "multiplier")
