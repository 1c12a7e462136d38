"""Every query that has a DuckDB restatement returns exactly the same rows.

Run over the small table copy with NULLs, repeated rows and repeated keys,
and over the smallest regular table set.
"""

from __future__ import annotations

import pytest

from compare import assert_same, duck
from shopsift.plans import listings, messages, publishing, rankings, sessions, snapshots, trends

CASES = {
    "card_specs": (listings.card_specs, listings.CARD_SPECS_SQL),
    "image_url": (listings.image_url, listings.IMAGE_URL_SQL),
    "price_clean": (listings.price_clean, listings.PRICE_CLEAN_SQL),
    "item_condition": (listings.item_condition, listings.ITEM_CONDITION_SQL),
    "disk_capacity": (listings.disk_capacity, listings.DISK_CAPACITY_SQL),
    "ram_capacity": (listings.ram_capacity, listings.RAM_CAPACITY_SQL),
    "cpu_vendor_tier": (listings.cpu_vendor_tier, listings.CPU_VENDOR_TIER_SQL),
    "gpu_class": (listings.gpu_class, listings.GPU_CLASS_SQL),
    "screen_size": (listings.screen_size, listings.SCREEN_SIZE_SQL),
    "brand_label": (listings.brand_label, listings.BRAND_LABEL_SQL),
    "cpu_model": (listings.cpu_model, listings.CPU_MODEL_SQL),
    "cpu_generation": (listings.cpu_generation, listings.CPU_GENERATION_SQL),
    "cpu_suffix": (listings.cpu_suffix, listings.CPU_SUFFIX_SQL),
    "price_display": (listings.price_display, listings.PRICE_DISPLAY_SQL),
    "listing_features": (listings.listing_features, listings.LISTING_FEATURES_SQL),
    "component_scores": (listings.component_scores, listings.COMPONENT_SCORES_SQL),
    "profile_cpu_multiplier": (listings.profile_cpu_multiplier, listings.PROFILE_CPU_MULTIPLIER_SQL),
    "profile_weights": (listings.profile_weights, listings.PROFILE_WEIGHTS_SQL),
    "listing_scores": (listings.listing_scores, listings.LISTING_SCORES_SQL),
    "cpu_spec_title_conflict": (listings.cpu_spec_title_conflict, listings.CPU_SPEC_TITLE_CONFLICT_SQL),
    "snapshot_listings": (snapshots.snapshot_listings, snapshots.SNAPSHOT_LISTINGS_SQL),
    "spec_widen": (snapshots.spec_widen, snapshots.SPEC_WIDEN_SQL),
    "spec_key_census": (snapshots.spec_key_census, snapshots.SPEC_KEY_CENSUS_SQL),
    "title_frequency": (snapshots.title_frequency, snapshots.TITLE_FREQUENCY_SQL),
    "card_dedup": (snapshots.card_dedup, snapshots.CARD_DEDUP_SQL),
    "crawl_hourly_volume": (snapshots.crawl_hourly_volume, snapshots.CRAWL_HOURLY_VOLUME_SQL),
    "late_card_report": (snapshots.late_card_report, snapshots.LATE_CARD_REPORT_SQL),
    "price_history": (trends.price_history, trends.PRICE_HISTORY_SQL),
    "price_drops": (trends.price_drops, trends.PRICE_DROPS_SQL),
    "listing_churn": (trends.listing_churn, trends.LISTING_CHURN_SQL),
    "listing_lifespan": (trends.listing_lifespan, trends.LISTING_LIFESPAN_SQL),
    "brand_share_daily": (trends.brand_share_daily, trends.BRAND_SHARE_DAILY_SQL),
    "condition_mix_daily": (trends.condition_mix_daily, trends.CONDITION_MIX_DAILY_SQL),
    "discount_leaders": (trends.discount_leaders, trends.DISCOUNT_LEADERS_SQL),
    "feature_null_report": (trends.feature_null_report, trends.FEATURE_NULL_REPORT_SQL),
    "crawl_trigger_decode": (messages.crawl_trigger_decode, messages.CRAWL_TRIGGER_DECODE_SQL),
    "snapshot_notice_decode": (messages.snapshot_notice_decode, messages.SNAPSHOT_NOTICE_DECODE_SQL),
    "snapshot_name": (messages.snapshot_name, messages.SNAPSHOT_NAME_SQL),
    "notice_coverage": (messages.notice_coverage, messages.NOTICE_COVERAGE_SQL),
    "category_request_stats": (messages.category_request_stats, messages.CATEGORY_REQUEST_STATS_SQL),
    "category_full_ranking": (rankings.category_full_ranking, rankings.CATEGORY_FULL_RANKING_SQL),
    "snapshot_top_k": (rankings.snapshot_top_k, rankings.SNAPSHOT_TOP_K_SQL),
    "profile_score_stats": (rankings.profile_score_stats, rankings.PROFILE_SCORE_STATS_SQL),
    "brand_best_per_category": (rankings.brand_best_per_category, rankings.BRAND_BEST_PER_CATEGORY_SQL),
    "price_band_top": (rankings.price_band_top, rankings.PRICE_BAND_TOP_SQL),
    "session_picks": (sessions.session_picks, sessions.SESSION_PICKS_SQL),
    "publish_rankings": (publishing.publish_rankings, publishing.PUBLISH_RANKINGS_SQL),
    "best_picks_latest": (publishing.best_picks_latest, publishing.BEST_PICKS_LATEST_SQL),
    "best_picks_distinct_titles": (publishing.best_picks_distinct_titles,
                                   publishing.BEST_PICKS_DISTINCT_TITLES_SQL),
    "rank_movement": (publishing.rank_movement, publishing.RANK_MOVEMENT_SQL),
    "category_views": (publishing.category_views, publishing.CATEGORY_VIEWS_SQL),
    "category_scan": (publishing.category_scan, publishing.CATEGORY_SCAN_SQL),
    "serve_category_requests": (publishing.serve_category_requests,
                                publishing.SERVE_CATEGORY_REQUESTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables(spark, odd, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, odd), duck(odd), sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_smallest_tables(spark, sf0001, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, sf0001), duck(sf0001), sql)
