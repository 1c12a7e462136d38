"""Column expressions that read typed laptop features out of shop text.

All are native Spark expressions (no Python UDF), safe with ANSI mode on or
off: bad or oversized numbers become NULL instead of raising.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopsift import rules


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def try_int(text: Column | str) -> Column:
    """``try_cast(text AS INT)``: NULL on junk or overflow, whatever the ANSI mode."""
    return _col(text).try_cast("int")


def keyword_label(text: Column | str, keyword_rules: Sequence[rules.KeywordRule],
                  default: str | None = None) -> Column:
    """First rule whose keyword ``text`` contains gives its label, else ``default``.

    NULL text matches no rule, so it takes the default.
    """
    t = _col(text)
    expr = None
    for rule in keyword_rules:
        cond = t.contains(rule.keyword)
        expr = F.when(cond, F.lit(rule.output)) if expr is None else expr.when(cond, F.lit(rule.output))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def price_value(text: Column | str) -> Column:
    """Whole-number price: drop every non-ASCII-digit, read as a 32-bit int.

    ``30.990.000đ`` and ``30,990,000đ`` give 30990000; no digits or a value over
    2147483647 gives NULL.
    """
    return try_int(F.regexp_replace(_col(text), "[^0-9]", ""))


def capacity_gb(text: Column | str) -> Column:
    """Size in GB: digits right before ``GB``, else before ``TB`` times 1024, else 0.

    ``8 GB`` gives NULL (no digit touches GB), ``1.5TB`` gives 5120 and
    ``1TB HDD + 256GB SSD`` gives 256.  NULL text gives 0.
    """
    t = _col(text)
    gb = try_int(F.regexp_extract(t, r"(\d+)GB", 1))
    tb = F.try_multiply(try_int(F.regexp_extract(t, r"(\d+)TB", 1)), F.lit(1024))
    return (F.when(t.contains("GB"), gb)
            .when(t.contains("TB"), tb)
            .otherwise(F.lit(0)))


def first_number(text: Column | str) -> Column:
    """First ASCII number (digits, optional point and digits) as a double, else NULL."""
    s = F.regexp_extract(_col(text), r"(\d+(\.\d+)?)", 1)
    return s.try_cast("double")


def cpu_vendor_tier(cpu_text: Column | str, name: Column | str,
                    vendor_rules: Sequence[rules.KeywordRule] = rules.VENDOR_RULES,
                    spec_pattern: str = rules.CPU_SPEC_PATTERN,
                    title_pattern: str = rules.CPU_TITLE_PATTERN) -> tuple[Column, Column]:
    """CPU vendor and series number, from the CPU spec or else from the title.

    Returns ``(vendor, tier)``.  Group 1 of the match names the vendor by the
    ordered ``vendor_rules``; group 2 is the tier.
    """
    spec = _col(cpu_text)
    title = _col(name)
    use_spec = spec.isNotNull()
    g1 = F.when(use_spec, F.regexp_extract(spec, spec_pattern, 1)).otherwise(
        F.regexp_extract(title, title_pattern, 1))
    g2 = F.when(use_spec, F.regexp_extract(spec, spec_pattern, 2)).otherwise(
        F.regexp_extract(title, title_pattern, 2))
    return keyword_label(g1, vendor_rules, None), try_int(g2)


def title_tier(name: Column | str, title_pattern: str = rules.CPU_TITLE_PATTERN) -> Column:
    """CPU series number read from the title alone."""
    return try_int(F.regexp_extract(_col(name), title_pattern, 2))


def cpu_model(name: Column | str,
              dash_pattern: str = rules.MODEL_AFTER_DASH_PATTERN,
              bars_pattern: str = rules.MODEL_BETWEEN_BARS_PATTERN) -> Column:
    """CPU model cut out of the title, trailing whitespace removed.

    After the first ``- `` up to the next `` |`` when the title holds `` - ``,
    otherwise between the first ``| `` and the next ``|``.  No match gives ''.
    """
    t = _col(name)
    raw = F.when(t.contains(" - "), F.regexp_extract(t, dash_pattern, 1)).otherwise(
        F.regexp_extract(t, bars_pattern, 1))
    return F.regexp_replace(raw, r"\s+$", "")


def lenient_int(text: Column | str) -> Column:
    """Text to int the way a non-ANSI cast reads it.

    Spaces are trimmed; ``[+-]?.digits*`` is 0; otherwise a trailing
    ``.digits*`` is dropped and ``[+-]?digits`` is read; anything else is NULL.
    """
    t = F.trim(_col(text))
    whole = F.regexp_replace(t, r"\.[0-9]*$", "")
    return (F.when(t.rlike(r"^[+-]?\.[0-9]*$"), F.lit(0))
            .when(whole.rlike(r"^[+-]?[0-9]+$"), try_int(whole)))


def tail_window(text: Column | str, from_end: int, length: int) -> Column:
    """``length`` characters starting ``from_end`` characters before the end.

    Positions before the start of the text are dropped, not shifted.
    """
    return F.substring(_col(text), -from_end, length)


def cpu_generation(model: Column | str) -> Column:
    """CPU generation read at a fixed offset from the end of the model.

    ``raw`` is the two characters six from the end.  Above 20 it is a
    four-or-five digit model number and the generation is ``raw // 10``; 1 or
    -1 means a two-digit generation five from the end; a negative value is a
    hyphen read as a sign; otherwise ``raw``, or one character five from the end.
    """
    m = _col(model)
    raw = lenient_int(tail_window(m, 6, 2)).cast("bigint")
    return (F.when(raw > 20, F.floor(raw / 10))
            .when((raw == 1) | (raw == -1), lenient_int(tail_window(m, 5, 2)).cast("bigint"))
            .when(raw < 0, -raw)
            .when(raw.isNotNull(), raw)
            .otherwise(lenient_int(tail_window(m, 5, 1)).cast("bigint")))


def cpu_suffix(model: Column | str) -> Column:
    """Power-class suffix: ``G7`` when present, else the trailing ASCII letters."""
    m = _col(model)
    return (F.when(m.contains("G7"), F.lit("G7"))
            .otherwise(F.regexp_extract(m, r"([A-Za-z]+)$", 1)))


def image_url(path: Column | str, origin: str = rules.SHOP_ORIGIN) -> Column:
    """Prefix the shop origin unless the path already contains it; NULL stays NULL."""
    p = _col(path)
    return F.when(p.contains(origin), p).otherwise(F.concat(F.lit(origin), p))


def price_text(price: Column | str, separator: str = ",", currency: str = "đ") -> Column:
    """Integer price with digits grouped in threes by ``separator``, then ``currency``."""
    p = _col(price)
    grouped = F.format_number(p.cast("bigint"), 0)
    if separator != ",":
        grouped = F.regexp_replace(grouped, ",", separator.replace("\\", "\\\\").replace("$", "\\$"))
    return F.when(p.isNotNull(), F.concat(grouped, F.lit(currency)))


def score_coalesce(normal: Column, office: Column, gaming: Column, business: Column) -> Column:
    """First score present, where 0 counts as absent for normal, office and gaming."""
    return F.coalesce(F.nullif(normal, F.lit(0.0)), F.nullif(office, F.lit(0.0)),
                      F.nullif(gaming, F.lit(0.0)), business)


def contains_any(text: Column, needles: Iterable[str]) -> Column:
    cond = None
    for n in needles:
        c = text.contains(n)
        cond = c if cond is None else (cond | c)
    return cond if cond is not None else F.lit(False)
