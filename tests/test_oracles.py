"""Every job with a SQL statement of its result matches DuckDB on the same tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duck_rows
from tripvane.plans import etl, fleet, maps, operations, quality, reports, services, summaries
from tripvane.streaming import jobs as streams

CASES = [
    (reports.fare_by_distance_job, reports.FARE_BY_DISTANCE_SQL),
    (reports.distance_bin_axis_job, reports.DISTANCE_BIN_AXIS_SQL),
    (reports.trip_class_counts_job, reports.TRIP_CLASS_COUNTS_SQL),
    (reports.distance_summary_job, reports.DISTANCE_SUMMARY_SQL),
    (reports.distance_histogram_job, reports.DISTANCE_HISTOGRAM_SQL),
    (reports.shared_ride_report_job, reports.SHARED_RIDE_REPORT_SQL),
    (reports.location_activity_job, reports.LOCATION_ACTIVITY_SQL),
    (reports.hourly_activity_job, reports.HOURLY_ACTIVITY_SQL),
    (reports.top_pickup_locations_job, reports.TOP_PICKUP_LOCATIONS_SQL),
    (reports.top_dropoff_locations_job, reports.TOP_DROPOFF_LOCATIONS_SQL),
    (operations.borough_flows_job, operations.BOROUGH_FLOWS_SQL),
    (operations.zone_hourly_demand_job, operations.ZONE_HOURLY_DEMAND_SQL),
    (operations.weekday_hour_profile_job, operations.WEEKDAY_HOUR_PROFILE_SQL),
    (operations.company_monthly_summary_job, operations.COMPANY_MONTHLY_SUMMARY_SQL),
    (operations.driver_pay_share_job, operations.DRIVER_PAY_SHARE_SQL),
    (operations.fare_components_by_borough_job, operations.FARE_COMPONENTS_BY_BOROUGH_SQL),
    (operations.tip_rate_by_zone_job, operations.TIP_RATE_BY_ZONE_SQL),
    (operations.airport_daily_trips_job, operations.AIRPORT_DAILY_TRIPS_SQL),
    (operations.request_wait_by_zone_job, operations.REQUEST_WAIT_BY_ZONE_SQL),
    (operations.accessible_ride_report_job, operations.ACCESSIBLE_RIDE_REPORT_SQL),
    (operations.shared_ride_by_zone_job, operations.SHARED_RIDE_BY_ZONE_SQL),
    (operations.shared_ride_by_hour_job, operations.SHARED_RIDE_BY_HOUR_SQL),
    (operations.peak_hour_per_zone_job, operations.PEAK_HOUR_PER_ZONE_SQL),
    (operations.top_zones_per_borough_job, operations.TOP_ZONES_PER_BOROUGH_SQL),
    (operations.daily_trips_running_total_job, operations.DAILY_TRIPS_RUNNING_TOTAL_SQL),
    (operations.zone_week_over_week_job, operations.ZONE_WEEK_OVER_WEEK_SQL),
    (operations.fare_per_mile_by_hour_job, operations.FARE_PER_MILE_BY_HOUR_SQL),
    (operations.hourly_speed_profile_job, operations.HOURLY_SPEED_PROFILE_SQL),
    (operations.borough_hourly_pickups_job, operations.BOROUGH_HOURLY_PICKUPS_SQL),
    (operations.base_dispatch_gap_job, operations.BASE_DISPATCH_GAP_SQL),
    (operations.for_hire_daily_volume_job, operations.FOR_HIRE_DAILY_VOLUME_SQL),
    (operations.base_monthly_activity_job, operations.BASE_MONTHLY_ACTIVITY_SQL),
    (operations.hv_legacy_zone_share_job, operations.HV_LEGACY_ZONE_SHARE_SQL),
    (operations.legacy_shared_share_job, operations.LEGACY_SHARED_SHARE_SQL),
    (quality.speed_outliers_job, quality.SPEED_OUTLIERS_SQL),
    (quality.duration_mismatch_job, quality.DURATION_MISMATCH_SQL),
    (quality.out_of_span_trips_job, quality.OUT_OF_SPAN_TRIPS_SQL),
    (quality.unknown_zone_trips_job, quality.UNKNOWN_ZONE_TRIPS_SQL),
    (quality.duplicate_zone_ids_job, quality.DUPLICATE_ZONE_IDS_SQL),
    (quality.idle_zones_job, quality.IDLE_ZONES_SQL),
    (quality.trip_deduplication_job, quality.TRIP_DEDUPLICATION_SQL),
    (maps.zone_centres_job, maps.ZONE_CENTRES_SQL),
    (maps.zone_catalogue_job, maps.ZONE_CATALOGUE_SQL),
    (maps.zone_extent_job, maps.ZONE_EXTENT_SQL),
    (maps.pickup_heat_job, maps.PICKUP_HEAT_SQL),
    (maps.dropoff_heat_job, maps.DROPOFF_HEAT_SQL),
    (maps.heat_breaks_job, maps.HEAT_BREAKS_SQL),
    (maps.zone_rings_job, maps.ZONE_RINGS_SQL),
    (maps.zone_labels_job, maps.ZONE_LABELS_SQL),
    (maps.zone_flows_job, maps.ZONE_FLOWS_SQL),
    (maps.zone_area_sqft_job, maps.ZONE_AREA_SQFT_SQL),
    (maps.zone_pickup_density_job, maps.ZONE_PICKUP_DENSITY_SQL),
    (maps.zone_geometry_from_wkt_job, maps.ZONE_GEOMETRY_FROM_WKT_SQL),
    (etl.trip_file_conversion_job, etl.TRIP_FILE_CONVERSION_SQL),
    (etl.zone_lookup_cleaning_job, etl.ZONE_LOOKUP_CLEANING_SQL),
    (etl.trip_cleaning_job, etl.TRIP_CLEANING_SQL),
    (etl.merged_trips_job, etl.MERGED_TRIPS_SQL),
    (etl.trip_etl_run_job, etl.TRIP_ETL_RUN_SQL),
    (etl.legacy_trip_enrichment_job, etl.LEGACY_TRIP_ENRICHMENT_SQL),
    (etl.monthly_trip_load_job, etl.MONTHLY_TRIP_LOAD_SQL),
    (etl.trip_schema_validation_job, etl.TRIP_SCHEMA_VALIDATION_SQL),
    (streams.trip_stream_ingest_job, etl.MERGED_TRIPS_SQL),
    (streams.stream_trip_dedup_job, quality.TRIP_DEDUPLICATION_SQL),
    (streams.stream_trip_quarantine_job, etl.TRIP_SCHEMA_VALIDATION_SQL),
    (streams.stream_zone_hourly_pickups_job, operations.ZONE_HOURLY_DEMAND_SQL),
    (streams.stream_company_daily_revenue_job, operations.COMPANY_DAILY_REVENUE_SQL),
    (streams.stream_location_activity_job, operations.VALID_LOCATION_ACTIVITY_SQL),
    (streams.stream_contested_pickups_job, streams.CONTESTED_PICKUPS_SQL),
    (etl.valid_trips_job, etl.VALID_TRIPS_SQL),
    (etl.pickup_zone_join_job, etl.PICKUP_ZONE_JOIN_SQL),
    (etl.dropoff_zone_join_job, etl.DROPOFF_ZONE_JOIN_SQL),
    (reports.fare_inputs_job, reports.FARE_INPUTS_SQL),
    (reports.shared_trips_job, reports.SHARED_TRIPS_SQL),
    (reports.pickups_by_location_job, reports.PICKUPS_BY_LOCATION_SQL),
    (reports.dropoffs_by_location_job, reports.DROPOFFS_BY_LOCATION_SQL),
    (reports.pickups_by_hour_job, reports.PICKUPS_BY_HOUR_SQL),
    (reports.dropoffs_by_hour_job, reports.DROPOFFS_BY_HOUR_SQL),
    (reports.shared_counts_job, reports.SHARED_COUNTS_SQL),
    (reports.shared_request_share_job, reports.SHARED_REQUEST_SHARE_SQL),
    (reports.shared_effectiveness_job, reports.SHARED_EFFECTIVENESS_SQL),
    (reports.shared_success_ratio_job, reports.SHARED_SUCCESS_RATIO_SQL),
    (etl.for_hire_trip_history_job, etl.FOR_HIRE_TRIP_HISTORY_SQL),
    (fleet.trips_in_progress_job, fleet.TRIPS_IN_PROGRESS_SQL),
    (fleet.pooling_potential_job, fleet.POOLING_POTENTIAL_SQL),
    (fleet.demand_anomalies_job, fleet.DEMAND_ANOMALIES_SQL),
    (fleet.zone_car_balance_job, fleet.ZONE_CAR_BALANCE_SQL),
    (services.last_high_volume_pickup_job, services.LAST_HIGH_VOLUME_PICKUP_SQL),
    (services.base_sessions_job, services.BASE_SESSIONS_SQL),
    (services.company_price_index_job, services.COMPANY_PRICE_INDEX_SQL),
    (summaries.fare_subtotals_job, summaries.FARE_SUBTOTALS_SQL),
    (summaries.public_trip_release_job, summaries.PUBLIC_TRIP_RELEASE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__.removesuffix("_job") for c in CASES])
@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_matches_duckdb(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    df = job(spark, data_dir)
    expected = duck_rows(data_dir, sql)
    assert_same_rows(df.collect(), expected)
