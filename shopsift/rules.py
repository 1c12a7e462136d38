"""Rule sets that turn shop text into laptop features and scores.

Every rule list is ordered and the first match wins; matching is case-sensitive
and by exact code points.  The defaults reproduce the shop's published scoring,
quirks included (an office weight sum of 1.10, a lower-case ``p`` suffix test,
``Think`` mapping to Thinkpad after ``Lenovo``), so results stay comparable
with rankings already published.  Callers may pass their own rule objects.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Spec-table keys of the shop's card layout, in Unicode NFC.
SPEC_CPU = "CPU"
SPEC_RAM = "RAM"
SPEC_DISK = "Ổ cứng"  # "Ổ cứng"
SPEC_GPU = "Card"
SPEC_SCREEN = "M.Hình"  # "M.Hình"

# Spec keys widened into snapshot columns, and the column each one becomes.
DEFAULT_SPEC_COLUMNS: tuple[tuple[str, str], ...] = (
    (SPEC_CPU, "cpu_text"),
    (SPEC_RAM, "ram_text"),
    (SPEC_DISK, "disk_text"),
    (SPEC_GPU, "gpu_text"),
    (SPEC_SCREEN, "screen_text"),
)

SHOP_ORIGIN = "https://shop.example"

CATEGORIES: tuple[str, ...] = ("normal", "gaming", "office", "business")


@dataclass(frozen=True)
class KeywordRule:
    """``keyword`` found in the text gives ``label`` (the keyword itself when None)."""

    keyword: str
    label: str | None = None

    @property
    def output(self) -> str:
        return self.keyword if self.label is None else self.label


# Condition tags in titles: keyword, label.  "Mới 100%" is NFC.
CONDITION_RULES: tuple[KeywordRule, ...] = (
    KeywordRule("New 100%"),
    KeywordRule("New Outlet"),
    KeywordRule("Mới 100%", "New 100%"),
)
CONDITION_DEFAULT = "Unknown"

# Graphics classes by spec keyword.
GPU_RULES: tuple[KeywordRule, ...] = (
    KeywordRule("RTX"),
    KeywordRule("GTX"),
    KeywordRule("AMD"),
)
GPU_DEFAULT = "default"

# Brand keywords in title order of precedence: keyword, label.
BRAND_RULES: tuple[KeywordRule, ...] = (
    KeywordRule("MSI"),
    KeywordRule("Lenovo"),
    KeywordRule("Acer"),
    KeywordRule("Dell"),
    KeywordRule("DELL", "Dell"),
    KeywordRule("HP"),
    KeywordRule("Asus"),
    KeywordRule("Think", "Thinkpad"),
    KeywordRule("ASUS"),
    KeywordRule("Surface", "Microsoft Surface"),
    KeywordRule("Mac", "Macbook"),
)

# CPU vendor from the text before the series number: keyword, vendor.
VENDOR_RULES: tuple[KeywordRule, ...] = (
    KeywordRule("i", "Intel"),
    KeywordRule("R", "Ryzen"),
    KeywordRule("AMD", "Ryzen"),
    KeywordRule("I", "Intel"),
)

# Patterns: vendor text and series number in the CPU spec, and in the title.
CPU_SPEC_PATTERN = r"(\D+)(\d+)"
CPU_TITLE_PATTERN = r"(Intel|AMD|Ryzen).+?(\d+)"
# CPU model inside the title: after " - " when present, else between bars.
MODEL_AFTER_DASH_PATTERN = r"- (.*?) \|"
MODEL_BETWEEN_BARS_PATTERN = r"\| (.*?)\|"

# Condition discount of the score: item_condition, factor.
CONDITION_FACTORS: tuple[tuple[str, float], ...] = (
    ("New 100%", 1.0),
    ("New Outlet", 0.95),
)
CONDITION_FACTOR_DEFAULT = 0.9

# GPU points: gpu_class, points.
GPU_POINTS: tuple[tuple[str, int], ...] = (
    ("RTX", 8),
    ("GTX", 4),
    ("AMD", 4),
)
GPU_POINTS_DEFAULT = 0


@dataclass(frozen=True)
class SuffixRule:
    """Any of ``letters`` contained in the CPU suffix gives ``multiplier``."""

    letters: tuple[str, ...]
    multiplier: float


@dataclass(frozen=True)
class Profile:
    """One usage profile: seven score weights and the CPU suffix multipliers."""

    category: str
    w_disk: float
    w_ram: float
    w_screen: float
    w_price: float
    w_discount: float
    w_cpu: float
    w_gpu: float
    suffix_rules: tuple[SuffixRule, ...] = field(default_factory=tuple)
    suffix_default: float = 1.0

    @property
    def score_column(self) -> str:
        return "score" if self.category == "normal" else f"{self.category}_score"

    @property
    def weights(self) -> tuple[float, ...]:
        return (self.w_disk, self.w_ram, self.w_screen, self.w_price,
                self.w_discount, self.w_cpu, self.w_gpu)


WEIGHT_NAMES: tuple[str, ...] = (
    "w_disk", "w_ram", "w_screen", "w_price", "w_discount", "w_cpu", "w_gpu")

# Profile weights (disk, ram, screen, price, discount, cpu, gpu) and suffix
# multipliers of the four usage profiles.
PROFILES: tuple[Profile, ...] = (
    Profile("normal", 0.15, 0.25, 0.05, 0.10, 0.05, 0.25, 0.15),
    Profile("gaming", 0.10, 0.25, 0.05, 0.10, 0.05, 0.25, 0.20,
            (SuffixRule(("K", "X"), 1.2), SuffixRule(("H",), 1.0),
             SuffixRule(("p", "G"), 0.9)), 0.8),
    Profile("office", 0.15, 0.25, 0.05, 0.20, 0.05, 0.25, 0.15,
            (SuffixRule(("G", "p"), 1.2),), 1.0),
    Profile("business", 0.15, 0.20, 0.05, 0.20, 0.05, 0.25, 0.10,
            (SuffixRule(("G", "U", "p"), 1.1),), 0.9),
)

# Scale of each score term: disk per 64 GB, RAM and screen per 2, prices per
# two million đồng.
DISK_SCALE = 64
RAM_SCALE = 2
SCREEN_SCALE = 2
PRICE_SCALE = 2_000_000


def profile(category: str, profiles: tuple[Profile, ...] = PROFILES) -> Profile:
    for p in profiles:
        if p.category == category:
            return p
    valid = ", ".join(p.category for p in profiles)
    raise ValueError(f"unknown category {category!r}; valid categories are {valid}")
