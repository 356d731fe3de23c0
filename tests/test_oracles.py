"""Every query with reference SQL equals that SQL on DuckDB, on regular and odd tables."""

from __future__ import annotations

import pytest

from bidlake.plans import audience, geo, graphs, identity, ingest, lookups, profiles, reports, tags
from bidlake.streaming import jobs as streams
from tests.oracle import assert_same_rows

CASES = {
    "location_report": (reports.location_report, reports.LOCATION_FUNNEL_SQL),
    "carrier_report": (reports.carrier_report, reports.CARRIER_FUNNEL_SQL),
    "network_report": (reports.network_report, reports.NETWORK_FUNNEL_SQL),
    "device_report": (reports.device_report, reports.DEVICE_FUNNEL_SQL),
    "os_report": (reports.os_report, reports.OS_FUNNEL_SQL),
    "funnel_by_app_and_channel": (reports.funnel_by_app_and_channel, reports.APP_CHANNEL_FUNNEL_SQL),
    "funnel_by_day": (reports.funnel_by_day, reports.DAY_FUNNEL_SQL),
    "funnel_by_hour": (reports.funnel_by_hour, reports.HOUR_FUNNEL_SQL),
    "funnel_by_city_and_app": (reports.funnel_by_city_and_app, reports.CITY_APP_FUNNEL_SQL),
    "funnel_totals": (reports.funnel_totals, reports.TOTAL_FUNNEL_SQL),
    "location_report_sql": (reports.location_report_sql, reports.LOCATION_MEASURES_SQL),
    "app_report": (reports.app_report, reports.APP_NAME_MEASURES_SQL),
    "region_counts": (reports.region_counts, reports.REGION_COUNTS_SQL),
    "tag_ad_slot_counts": (tags.tag_ad_slot_counts, tags.AD_SLOT_TAG_COUNTS_SQL),
    "tag_app_counts": (tags.tag_app_counts, tags.APP_TAG_COUNTS_SQL),
    "tag_app_by_id_counts": (tags.tag_app_by_id_counts, tags.APP_BY_ID_TAG_COUNTS_SQL),
    "tag_channel_counts": (tags.tag_channel_counts, tags.CHANNEL_TAG_COUNTS_SQL),
    "tag_os_counts": (tags.tag_os_counts, tags.OS_TAG_COUNTS_SQL),
    "tag_network_counts": (tags.tag_network_counts, tags.NETWORK_TAG_COUNTS_SQL),
    "tag_carrier_counts": (tags.tag_carrier_counts, tags.CARRIER_TAG_COUNTS_SQL),
    "tag_keyword_counts": (tags.tag_keyword_counts, tags.KEYWORD_TAG_COUNTS_SQL),
    "tag_location_counts": (tags.tag_location_counts, tags.LOCATION_TAG_COUNTS_SQL),
    "tag_business_area_counts": (tags.tag_business_area_counts, tags.BUSINESS_AREA_TAG_COUNTS_SQL),
    "all_tag_counts": (tags.all_tag_counts, tags.ALL_TAG_COUNTS_SQL),
    "top_keyword_tags": (tags.top_keyword_tags, tags.TOP_KEYWORD_TAGS_SQL),
    "keyword_tag_trend": (tags.keyword_tag_trend, tags.KEYWORD_TAG_TREND_SQL),
    "device_id_counts": (identity.device_id_counts, identity.DEVICE_ID_COUNTS_SQL),
    "primary_id_counts": (identity.primary_id_counts, identity.PRIMARY_ID_COUNTS_SQL),
    "identity_edges": (identity.identity_edges, identity.IDENTITY_EDGES_SQL),
    "identity_components": (identity.identity_components, identity.IDENTITY_COMPONENTS_SQL),
    "identity_component_sizes": (identity.identity_component_sizes, identity.IDENTITY_COMPONENT_SIZES_SQL),
    "largest_identity_components": (identity.largest_identity_components,
                                    identity.LARGEST_IDENTITY_COMPONENTS_SQL),
    "graph_components": (graphs.graph_components, graphs.GRAPH_COMPONENTS_SQL),
    "graph_component_sizes": (graphs.graph_component_sizes, graphs.GRAPH_COMPONENT_SIZES_SQL),
    "graph_component_members": (graphs.graph_component_members, graphs.GRAPH_COMPONENT_MEMBERS_SQL),
    "geo_box_counts": (geo.geo_box_counts, geo.GEO_BOX_COUNTS_SQL),
    "geohash_cell_counts": (geo.geohash_cell_counts, geo.GEOHASH_CELL_COUNTS_SQL),
    "geocode_response_scan": (geo.geocode_response_scan, geo.GEOCODE_RESPONSE_SCAN_SQL),
    "response_business_areas": (geo.response_business_areas, geo.RESPONSE_BUSINESS_AREAS_SQL),
    "response_pois": (geo.response_pois, geo.RESPONSE_POIS_SQL),
    "poi_area_counts": (geo.poi_area_counts, geo.POI_AREA_COUNTS_SQL),
    "poi_area_totals": (geo.poi_area_totals, geo.POI_AREA_TOTALS_SQL),
    "poi_type_counts": (geo.poi_type_counts, geo.POI_TYPE_COUNTS_SQL),
    "geo_cache_refresh": (geo.geo_cache_refresh, geo.GEO_CACHE_REFRESH_SQL),
    "business_area_profiles": (profiles.business_area_profiles, profiles.BUSINESS_AREA_PROFILES_SQL),
    "business_area_profiles_refreshed": (profiles.business_area_profiles_refreshed,
                                         profiles.BUSINESS_AREA_PROFILES_REFRESHED_SQL),
    "tag_profiles_by_id_list": (profiles.tag_profiles_by_id_list, profiles.TAG_PROFILES_BY_ID_LIST_SQL),
    "custom_tagger_profiles": (profiles.custom_tagger_profiles, profiles.CUSTOM_TAGGER_PROFILES_SQL),
    "profile_by_primary_id": (profiles.profile_by_primary_id, profiles.PROFILE_BY_PRIMARY_ID_SQL),
    "profile_text": (profiles.profile_text, profiles.PROFILE_TEXT_SQL),
    "profile_preview": (profiles.profile_preview, profiles.PROFILE_PREVIEW_SQL),
    "merged_identity_profiles": (profiles.merged_identity_profiles, profiles.MERGED_IDENTITY_PROFILES_SQL),
    "primary_id_profile_store": (profiles.primary_id_profile_store, profiles.PRIMARY_ID_PROFILE_STORE_SQL),
    "component_profile_store": (profiles.component_profile_store, profiles.COMPONENT_PROFILE_STORE_SQL),
    "weighted_tagger_profiles": (profiles.weighted_tagger_profiles, profiles.WEIGHTED_TAGGER_PROFILES_SQL),
    "daily_audience_build": (audience.daily_audience_build, audience.DAILY_AUDIENCE_SQL),
    "profile_store_backfill": (audience.profile_store_backfill, audience.PROFILE_STORE_BACKFILL_SQL),
    "audience_export": (audience.audience_export, audience.AUDIENCE_EXPORT_SQL),
    "channel_reach": (audience.channel_reach, audience.CHANNEL_REACH_SQL),
    "long_term_profiles": (audience.long_term_profiles, audience.LONG_TERM_PROFILES_SQL),
    "ingest_typed_values": (ingest.ingest_typed_values, ingest.INGEST_TYPED_VALUES_SQL),
    "daily_reports_build": (reports.daily_reports_build, reports.DAILY_REPORTS_SQL),
    "geocode_worklist": (geo.geocode_worklist, geo.GEOCODE_WORKLIST_SQL),
    "ingest_log": (ingest.ingest_log, ingest.INGEST_LOG_SQL),
    "ingest_region_counts": (ingest.ingest_region_counts, ingest.INGEST_REGION_COUNTS_SQL),
    "ingest_rejected_lines": (ingest.ingest_rejected_lines, ingest.INGEST_REJECTED_LINES_SQL),
    "log_partitioned_write": (ingest.log_partitioned_write, ingest.LOG_PARTITIONED_WRITE_SQL),
    "duplicate_log_rows": (ingest.duplicate_log_rows, ingest.DUPLICATE_LOG_ROWS_SQL),
    "app_dict_load": (lookups.app_dict_load, lookups.APP_DICT_LOAD_SQL),
    "stopword_load": (lookups.stopword_load, lookups.STOPWORD_LOAD_SQL),
    "stream_log_ingest": (streams.stream_log_ingest, ingest.INGEST_LOG_SQL),
    "stream_location_funnel": (streams.stream_location_funnel, reports.LOCATION_FUNNEL_SQL),
    "stream_primary_id_profiles": (streams.stream_primary_id_profiles, profiles.PROFILE_BY_PRIMARY_ID_SQL),
    "stream_geo_cache_refresh": (streams.stream_geo_cache_refresh, geo.GEO_CACHE_REFRESH_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_small_tables(spark, sf001, name):
    query, sql = CASES[name]
    assert_same_rows(query(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_tables(spark, odd, name):
    query, sql = CASES[name]
    assert_same_rows(query(spark, odd), sql, odd)
