"""Shared pieces of the DuckDB statements that restate what the jobs compute.

The jobs run on Spark; these statements are an independent, plain-SQL account
of the same rules, used by the tests to check the jobs on real tables.  Each
job module defines its statements as top-level constants built from these
pieces.

DuckDB's regular expressions differ from Java's in one way that matters here:
``.`` in Java stops at any line terminator, so the statements spell that out.
"""

from __future__ import annotations

# Java's "." (any character except a line terminator), in DuckDB's syntax.
DOT = r"[^\n\r\x{85}\x{2028}\x{2029}]"

# Spec value of a key: the last spec row whose piece 1 is the key.
def spec_value_sql(key: str, pieces: str = "_pieces") -> str:
    return f"list_reverse(list_filter({pieces}, lambda p: p[2] = '{key}'))[1][3]"


def contains_sql(text: str, needle: str) -> str:
    return f"(strpos({text}, '{needle}') > 0)"


def keyword_case(text: str, rules_: list[tuple[str, str]], default: str | None) -> str:
    whens = " ".join(f"WHEN {contains_sql(text, k)} THEN '{v}'" for k, v in rules_)
    d = "NULL" if default is None else f"'{default}'"
    return f"CASE {whens} ELSE {d} END"


def capacity_sql(text: str) -> str:
    return (f"CASE WHEN {contains_sql(text, 'GB')} THEN TRY_CAST(regexp_extract({text}, '(\\d+)GB', 1) AS INTEGER) "
            f"WHEN {contains_sql(text, 'TB')} THEN TRY_CAST(TRY_CAST(regexp_extract({text}, '(\\d+)TB', 1) AS BIGINT) * 1024 AS INTEGER) "
            f"ELSE 0 END")


def window_sql(m: str, from_end: int, length: int) -> str:
    """Spark's substring(m, -from_end, length): positions before the start dropped."""
    s0 = f"(length({m}) - {from_end})"
    e0 = f"least(length({m}) - {from_end} + {length}, length({m}))"
    return (f"CASE WHEN {e0} <= greatest({s0}, 0) THEN '' "
            f"ELSE substring({m}, greatest({s0}, 0) + 1, {e0} - greatest({s0}, 0)) END")


def lenient_int_sql(s: str) -> str:
    t = f"trim({s})"
    whole = f"regexp_replace({t}, '\\.[0-9]*$', '')"
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?\\.[0-9]*') THEN 0 "
            f"WHEN regexp_full_match({whole}, '[+-]?[0-9]+') THEN TRY_CAST({whole} AS INTEGER) END)")


def generation_sql(m: str) -> str:
    raw = f"CAST({lenient_int_sql(window_sql(m, 6, 2))} AS BIGINT)"
    two = f"CAST({lenient_int_sql(window_sql(m, 5, 2))} AS BIGINT)"
    one = f"CAST({lenient_int_sql(window_sql(m, 5, 1))} AS BIGINT)"
    return (f"CASE WHEN {raw} > 20 THEN CAST(floor({raw} / 10) AS BIGINT) "
            f"WHEN {raw} = 1 OR {raw} = -1 THEN {two} "
            f"WHEN {raw} < 0 THEN -{raw} "
            f"WHEN {raw} IS NOT NULL THEN {raw} ELSE {one} END")


CONDITION_CASE = keyword_case(
    "name", [("New 100%", "New 100%"), ("New Outlet", "New Outlet"), ("Mới 100%", "New 100%")],
    "Unknown")
GPU_CASE = keyword_case("gpu_text", [("RTX", "RTX"), ("GTX", "GTX"), ("AMD", "AMD")], "default")
BRAND_CASE = keyword_case("name", [
    ("MSI", "MSI"), ("Lenovo", "Lenovo"), ("Acer", "Acer"), ("Dell", "Dell"), ("DELL", "Dell"),
    ("HP", "HP"), ("Asus", "Asus"), ("Think", "Thinkpad"), ("ASUS", "ASUS"),
    ("Surface", "Microsoft Surface"), ("Mac", "Macbook")], None)
VENDOR_CASE = keyword_case("_g1", [("i", "Intel"), ("R", "Ryzen"), ("AMD", "Ryzen"), ("I", "Intel")], None)

TITLE_CPU_RE = f"(Intel|AMD|Ryzen){DOT}+?(\\d+)"

# listing_cards plus spec texts and every feature column.
FEATURES_CTE = f"""
_pc AS (
  SELECT *, list_filter(list_transform(coalesce(spec_rows, []::VARCHAR[]),
                                       lambda r: string_split(r, chr(10))),
                        lambda p: len(p) >= 3) AS _pieces
  FROM listing_cards
), _sp AS (
  SELECT *,
    {spec_value_sql('CPU')} AS cpu_text,
    {spec_value_sql('RAM')} AS ram_text,
    {spec_value_sql('Ổ cứng')} AS disk_text,
    {spec_value_sql('Card')} AS gpu_text,
    {spec_value_sql('M.Hình')} AS screen_text
  FROM _pc
), _f1 AS (
  SELECT *,
    TRY_CAST(regexp_replace(old_price_text, '[^0-9]', '', 'g') AS INTEGER) AS old_price,
    TRY_CAST(regexp_replace(current_price_text, '[^0-9]', '', 'g') AS INTEGER) AS current_price,
    {CONDITION_CASE} AS item_condition,
    {capacity_sql('disk_text')} AS disk_gb,
    {capacity_sql('ram_text')} AS ram_gb,
    CASE WHEN cpu_text IS NOT NULL THEN regexp_extract(cpu_text, '(\\D+)(\\d+)', 1)
         ELSE regexp_extract(name, '{TITLE_CPU_RE}', 1) END AS _g1,
    TRY_CAST(CASE WHEN cpu_text IS NOT NULL THEN regexp_extract(cpu_text, '(\\D+)(\\d+)', 2)
         ELSE regexp_extract(name, '{TITLE_CPU_RE}', 2) END AS INTEGER) AS cpu_tier,
    {GPU_CASE} AS gpu_class,
    TRY_CAST(regexp_extract(screen_text, '(\\d+(\\.\\d+)?)', 1) AS DOUBLE) AS screen_in,
    {BRAND_CASE} AS brand,
    regexp_replace(CASE WHEN {contains_sql('name', ' - ')}
                        THEN regexp_extract(name, '- ({DOT}*?) \\|', 1)
                        ELSE regexp_extract(name, '\\| ({DOT}*?)\\|', 1) END,
                   '[ \\t\\n\\x0B\\f\\r]+$', '') AS cpu_model
  FROM _sp
), feat AS (
  SELECT *,
    {VENDOR_CASE} AS cpu_vendor,
    {generation_sql('cpu_model')} AS cpu_gen,
    CASE WHEN cpu_model IS NULL THEN NULL WHEN {contains_sql('cpu_model', 'G7')} THEN 'G7'
         ELSE regexp_extract(cpu_model, '([A-Za-z]+)$', 1) END AS cpu_suffix
  FROM _f1
)"""

# Profiles: category, seven weights and the suffix multiplier of each.
PROFILES_CTE = """
_prof AS (
  SELECT * FROM (VALUES
    ('normal',   0.15, 0.25, 0.05, 0.10, 0.05, 0.25, 0.15),
    ('gaming',   0.10, 0.25, 0.05, 0.10, 0.05, 0.25, 0.20),
    ('office',   0.15, 0.25, 0.05, 0.20, 0.05, 0.25, 0.15),
    ('business', 0.15, 0.20, 0.05, 0.20, 0.05, 0.25, 0.10)
  ) AS t(category, w_disk, w_ram, w_screen, w_price, w_discount, w_cpu, w_gpu)
)"""

MULTIPLIER_CASE = """CASE category
  WHEN 'normal' THEN 1.0
  WHEN 'gaming' THEN CASE WHEN strpos(cpu_suffix, 'K') > 0 OR strpos(cpu_suffix, 'X') > 0 THEN 1.2
                          WHEN strpos(cpu_suffix, 'H') > 0 THEN 1.0
                          WHEN strpos(cpu_suffix, 'p') > 0 OR strpos(cpu_suffix, 'G') > 0 THEN 0.9
                          ELSE 0.8 END
  WHEN 'office' THEN CASE WHEN strpos(cpu_suffix, 'G') > 0 OR strpos(cpu_suffix, 'p') > 0 THEN 1.2 ELSE 1.0 END
  WHEN 'business' THEN CASE WHEN strpos(cpu_suffix, 'G') > 0 OR strpos(cpu_suffix, 'U') > 0
                              OR strpos(cpu_suffix, 'p') > 0 THEN 1.1 ELSE 0.9 END
END"""

# feat plus component scores, then one row per profile with its score.
SCORES_CTE = FEATURES_CTE + "," + PROFILES_CTE + f""",
_comp AS (
  SELECT *,
    CAST(CASE gpu_class WHEN 'RTX' THEN 8 WHEN 'GTX' THEN 4 WHEN 'AMD' THEN 4 ELSE 0 END AS INTEGER) AS gpu_score,
    CASE WHEN {contains_sql('cpu_model', 'GHz')} THEN CAST(cpu_tier AS BIGINT) + 8
         WHEN cpu_vendor = 'Ryzen' THEN CAST(cpu_tier AS BIGINT) + cpu_gen + 4
         ELSE CAST(cpu_tier AS BIGINT) + cpu_gen END AS cpu_score,
    CASE item_condition WHEN 'New 100%' THEN 1.0 WHEN 'New Outlet' THEN 0.95 ELSE 0.9 END::DOUBLE
      AS condition_factor
  FROM feat
), scored AS (
  SELECT c.*, p.category,
    CAST({MULTIPLIER_CASE} AS DOUBLE) AS multiplier,
    condition_factor * (
        CAST(disk_gb AS DOUBLE) / 64 * p.w_disk::DOUBLE
      + CAST(ram_gb AS DOUBLE) / 2 * p.w_ram::DOUBLE
      + screen_in / 2 * p.w_screen::DOUBLE
      - CAST(current_price AS DOUBLE) / 2000000 * p.w_price::DOUBLE
      + CAST(old_price - current_price AS DOUBLE) / 2000000 * p.w_discount::DOUBLE
      + cpu_score * CAST({MULTIPLIER_CASE} AS DOUBLE) * p.w_cpu::DOUBLE
      + gpu_score * p.w_gpu::DOUBLE) AS score
  FROM _comp c CROSS JOIN _prof p
)"""

# Rows of each snapshot's latest crawl, with page_no.
SNAPSHOT_CTE = """
_latest AS (
  SELECT snapshot_file, crawl_ts, crawl_id
  FROM (SELECT DISTINCT snapshot_file, crawl_ts, crawl_id FROM listing_cards)
  QUALIFY row_number() OVER (PARTITION BY snapshot_file ORDER BY crawl_ts DESC, crawl_id DESC) = 1
), snap AS (
  SELECT l.*, TRY_CAST(CASE WHEN regexp_full_match(regexp_extract(l.page_url, '[?&]page=([^&#]*)', 1), '[0-9]+')
                       THEN regexp_extract(l.page_url, '[?&]page=([^&#]*)', 1) END AS INTEGER) AS page_no,
         try_strptime(substr(l.snapshot_file, 1, 10), '%d-%m-%Y')::DATE AS snapshot_date
  FROM listing_cards l
  JOIN _latest t ON l.snapshot_file = t.snapshot_file AND l.crawl_ts = t.crawl_ts
                AND l.crawl_id = t.crawl_id
)"""


def on_snapshot(cte: str) -> str:
    """A features/scores CTE chain that reads snapshot rows instead of all cards."""
    return SNAPSHOT_CTE + "," + cte.replace("FROM listing_cards", "FROM snap", 1)
