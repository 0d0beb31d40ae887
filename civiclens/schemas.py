"""Declared schemas of the input tables.  Inputs are never schema-inferred."""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, DoubleType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)

_S, _L, _D, _T = StringType(), LongType(), DoubleType(), TimestampNTZType()

POINT = StructType([StructField("type", _S), StructField("coordinates", ArrayType(_D))])


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


SERVICE_REQUESTS = _schema(
    ("service_request_id", _L), ("requested_datetime", _T), ("updated_datetime", _T),
    ("closed_date", _T), ("status_description", _S), ("status_notes", _S),
    ("agency_responsible", _S), ("service_name", _S), ("service_subtype", _S),
    ("service_details", _S), ("address", _S), ("supervisor_district", _S),
    ("neighborhoods_sffind_boundaries", _S), ("police_district", _S), ("source", _S),
    ("lat", _S), ("long", _S))

INCIDENTS = _schema(
    ("row_id", _L), ("incident_datetime", _T), ("incident_date", _T), ("report_datetime", _T),
    ("incident_id", _L), ("incident_code", _S), ("incident_number", _S),
    ("report_type_description", _S), ("incident_category", _S), ("incident_subcategory", _S),
    ("incident_description", _S), ("resolution", _S), ("intersection", _S),
    ("police_district", _S), ("analysis_neighborhood", _S), ("supervisor_district", _S),
    ("latitude", _S), ("longitude", _S))

PERMITS = _schema(
    ("record_id", _L), ("permit_number", _S), ("permit_type", _S), ("permit_type_definition", _S),
    ("description", _S), ("status", _S), ("filed_date", _T), ("issued_date", _T),
    ("completed_date", _T), ("estimated_cost", _S), ("revised_cost", _S), ("street_number", _S),
    ("street_name", _S), ("street_suffix", _S), ("unit", _S), ("zipcode", _S),
    ("neighborhoods_analysis_boundaries", _S), ("supervisor_district", _S), ("location", POINT))

BUSINESSES = _schema(
    ("ttxid", _S), ("certificate_number", _S), ("ownership_name", _S), ("dba_name", _S),
    ("full_business_address", _S), ("city", _S), ("state", _S), ("business_zip", _S),
    ("dba_start_date", _T), ("dba_end_date", _T), ("location_start_date", _T),
    ("location_end_date", _T), ("naic_code", _S), ("naic_code_description", _S),
    ("neighborhoods_analysis_boundaries", _S), ("supervisor_district", _S), ("location", POINT))

METRO_MEASURES = [
    "median_listing_price", "active_listing_count", "median_days_on_market", "new_listing_count",
    "price_reduced_count", "pending_listing_count", "median_listing_price_per_square_foot",
    "median_square_feet", "average_listing_price", "total_listing_count"]

METRO_INVENTORY = _schema(
    ("month_date_yyyymm", _S), ("cbsa_code", _L), ("cbsa_title", _S), ("hh_rank", _L),
    *[(m, _D) for m in METRO_MEASURES], ("pending_ratio", _D), ("quality_flag", _L),
    ("snapshot", _S))

COUNTY_INVENTORY = _schema(
    ("month_date_yyyymm", _S), ("county_fips", _S), ("county_name", _S),
    ("median_listing_price", _S), ("median_listing_price_per_square_foot", _S),
    ("active_listing_count", _S), ("median_days_on_market", _S), ("quality_flag", _S),
    ("snapshot", _S))

SOURCE_VERSIONS = _schema(
    ("source", _S), ("etag", _S), ("last_modified", _S), ("fetched_at", _T),
    ("content_length", _L), ("snapshot", _S))

SOURCE_STATE = _schema(("source", _S), ("etag", _S), ("last_modified", _S), ("last_ingested", _S))

TABLES: dict[str, StructType] = {
    "service_requests": SERVICE_REQUESTS,
    "incidents": INCIDENTS,
    "permits": PERMITS,
    "businesses": BUSINESSES,
    "metro_inventory": METRO_INVENTORY,
    "county_inventory": COUNTY_INVENTORY,
    "source_versions": SOURCE_VERSIONS,
    "source_state": SOURCE_STATE,
}
