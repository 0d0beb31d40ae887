-- Rows, NULL count and NULL share of every stored column of the six input tables.
WITH counts AS (
  SELECT 'service_requests' AS table_name, 'service_request_id' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "service_request_id" IS NULL) AS nulls FROM service_requests
  UNION ALL SELECT 'service_requests' AS table_name, 'requested_datetime' AS column_name, TRUE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "requested_datetime" IS NULL) AS nulls FROM service_requests
  UNION ALL SELECT 'service_requests' AS table_name, 'updated_datetime' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "updated_datetime" IS NULL) AS nulls FROM service_requests
  UNION ALL SELECT 'service_requests' AS table_name, 'closed_date' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "closed_date" IS NULL) AS nulls FROM service_requests
  UNION ALL SELECT 'service_requests' AS table_name, 'status_description' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "status_description" IS NULL) AS nulls FROM service_requests
  UNION ALL SELECT 'service_requests' AS table_name, 'status_notes' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "status_notes" IS NULL) AS nulls FROM service_requests
  UNION ALL SELECT 'service_requests' AS table_name, 'agency_responsible' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "agency_responsible" IS NULL) AS nulls FROM service_requests
  UNION ALL SELECT 'service_requests' AS table_name, 'service_name' AS column_name, TRUE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "service_name" IS NULL) AS nulls FROM service_requests
  UNION ALL SELECT 'service_requests' AS table_name, 'service_subtype' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "service_subtype" IS NULL) AS nulls FROM service_requests
  UNION ALL SELECT 'service_requests' AS table_name, 'service_details' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "service_details" IS NULL) AS nulls FROM service_requests
  UNION ALL SELECT 'service_requests' AS table_name, 'address' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "address" IS NULL) AS nulls FROM service_requests
  UNION ALL SELECT 'service_requests' AS table_name, 'supervisor_district' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "supervisor_district" IS NULL) AS nulls FROM service_requests
  UNION ALL SELECT 'service_requests' AS table_name, 'neighborhoods_sffind_boundaries' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "neighborhoods_sffind_boundaries" IS NULL) AS nulls FROM service_requests
  UNION ALL SELECT 'service_requests' AS table_name, 'police_district' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "police_district" IS NULL) AS nulls FROM service_requests
  UNION ALL SELECT 'service_requests' AS table_name, 'source' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "source" IS NULL) AS nulls FROM service_requests
  UNION ALL SELECT 'service_requests' AS table_name, 'lat' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "lat" IS NULL) AS nulls FROM service_requests
  UNION ALL SELECT 'service_requests' AS table_name, 'long' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "long" IS NULL) AS nulls FROM service_requests
  UNION ALL SELECT 'incidents' AS table_name, 'row_id' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "row_id" IS NULL) AS nulls FROM incidents
  UNION ALL SELECT 'incidents' AS table_name, 'incident_datetime' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "incident_datetime" IS NULL) AS nulls FROM incidents
  UNION ALL SELECT 'incidents' AS table_name, 'incident_date' AS column_name, TRUE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "incident_date" IS NULL) AS nulls FROM incidents
  UNION ALL SELECT 'incidents' AS table_name, 'report_datetime' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "report_datetime" IS NULL) AS nulls FROM incidents
  UNION ALL SELECT 'incidents' AS table_name, 'incident_id' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "incident_id" IS NULL) AS nulls FROM incidents
  UNION ALL SELECT 'incidents' AS table_name, 'incident_code' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "incident_code" IS NULL) AS nulls FROM incidents
  UNION ALL SELECT 'incidents' AS table_name, 'incident_number' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "incident_number" IS NULL) AS nulls FROM incidents
  UNION ALL SELECT 'incidents' AS table_name, 'report_type_description' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "report_type_description" IS NULL) AS nulls FROM incidents
  UNION ALL SELECT 'incidents' AS table_name, 'incident_category' AS column_name, TRUE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "incident_category" IS NULL) AS nulls FROM incidents
  UNION ALL SELECT 'incidents' AS table_name, 'incident_subcategory' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "incident_subcategory" IS NULL) AS nulls FROM incidents
  UNION ALL SELECT 'incidents' AS table_name, 'incident_description' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "incident_description" IS NULL) AS nulls FROM incidents
  UNION ALL SELECT 'incidents' AS table_name, 'resolution' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "resolution" IS NULL) AS nulls FROM incidents
  UNION ALL SELECT 'incidents' AS table_name, 'intersection' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "intersection" IS NULL) AS nulls FROM incidents
  UNION ALL SELECT 'incidents' AS table_name, 'police_district' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "police_district" IS NULL) AS nulls FROM incidents
  UNION ALL SELECT 'incidents' AS table_name, 'analysis_neighborhood' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "analysis_neighborhood" IS NULL) AS nulls FROM incidents
  UNION ALL SELECT 'incidents' AS table_name, 'supervisor_district' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "supervisor_district" IS NULL) AS nulls FROM incidents
  UNION ALL SELECT 'incidents' AS table_name, 'latitude' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "latitude" IS NULL) AS nulls FROM incidents
  UNION ALL SELECT 'incidents' AS table_name, 'longitude' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "longitude" IS NULL) AS nulls FROM incidents
  UNION ALL SELECT 'permits' AS table_name, 'record_id' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "record_id" IS NULL) AS nulls FROM permits
  UNION ALL SELECT 'permits' AS table_name, 'permit_number' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "permit_number" IS NULL) AS nulls FROM permits
  UNION ALL SELECT 'permits' AS table_name, 'permit_type' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "permit_type" IS NULL) AS nulls FROM permits
  UNION ALL SELECT 'permits' AS table_name, 'permit_type_definition' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "permit_type_definition" IS NULL) AS nulls FROM permits
  UNION ALL SELECT 'permits' AS table_name, 'description' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "description" IS NULL) AS nulls FROM permits
  UNION ALL SELECT 'permits' AS table_name, 'status' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "status" IS NULL) AS nulls FROM permits
  UNION ALL SELECT 'permits' AS table_name, 'filed_date' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "filed_date" IS NULL) AS nulls FROM permits
  UNION ALL SELECT 'permits' AS table_name, 'issued_date' AS column_name, TRUE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "issued_date" IS NULL) AS nulls FROM permits
  UNION ALL SELECT 'permits' AS table_name, 'completed_date' AS column_name, TRUE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "completed_date" IS NULL) AS nulls FROM permits
  UNION ALL SELECT 'permits' AS table_name, 'estimated_cost' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "estimated_cost" IS NULL) AS nulls FROM permits
  UNION ALL SELECT 'permits' AS table_name, 'revised_cost' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "revised_cost" IS NULL) AS nulls FROM permits
  UNION ALL SELECT 'permits' AS table_name, 'street_number' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "street_number" IS NULL) AS nulls FROM permits
  UNION ALL SELECT 'permits' AS table_name, 'street_name' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "street_name" IS NULL) AS nulls FROM permits
  UNION ALL SELECT 'permits' AS table_name, 'street_suffix' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "street_suffix" IS NULL) AS nulls FROM permits
  UNION ALL SELECT 'permits' AS table_name, 'unit' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "unit" IS NULL) AS nulls FROM permits
  UNION ALL SELECT 'permits' AS table_name, 'zipcode' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "zipcode" IS NULL) AS nulls FROM permits
  UNION ALL SELECT 'permits' AS table_name, 'neighborhoods_analysis_boundaries' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "neighborhoods_analysis_boundaries" IS NULL) AS nulls FROM permits
  UNION ALL SELECT 'permits' AS table_name, 'supervisor_district' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "supervisor_district" IS NULL) AS nulls FROM permits
  UNION ALL SELECT 'permits' AS table_name, 'location' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "location" IS NULL) AS nulls FROM permits
  UNION ALL SELECT 'businesses' AS table_name, 'ttxid' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "ttxid" IS NULL) AS nulls FROM businesses
  UNION ALL SELECT 'businesses' AS table_name, 'certificate_number' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "certificate_number" IS NULL) AS nulls FROM businesses
  UNION ALL SELECT 'businesses' AS table_name, 'ownership_name' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "ownership_name" IS NULL) AS nulls FROM businesses
  UNION ALL SELECT 'businesses' AS table_name, 'dba_name' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "dba_name" IS NULL) AS nulls FROM businesses
  UNION ALL SELECT 'businesses' AS table_name, 'full_business_address' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "full_business_address" IS NULL) AS nulls FROM businesses
  UNION ALL SELECT 'businesses' AS table_name, 'city' AS column_name, TRUE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "city" IS NULL) AS nulls FROM businesses
  UNION ALL SELECT 'businesses' AS table_name, 'state' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "state" IS NULL) AS nulls FROM businesses
  UNION ALL SELECT 'businesses' AS table_name, 'business_zip' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "business_zip" IS NULL) AS nulls FROM businesses
  UNION ALL SELECT 'businesses' AS table_name, 'dba_start_date' AS column_name, TRUE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "dba_start_date" IS NULL) AS nulls FROM businesses
  UNION ALL SELECT 'businesses' AS table_name, 'dba_end_date' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "dba_end_date" IS NULL) AS nulls FROM businesses
  UNION ALL SELECT 'businesses' AS table_name, 'location_start_date' AS column_name, TRUE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "location_start_date" IS NULL) AS nulls FROM businesses
  UNION ALL SELECT 'businesses' AS table_name, 'location_end_date' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "location_end_date" IS NULL) AS nulls FROM businesses
  UNION ALL SELECT 'businesses' AS table_name, 'naic_code' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "naic_code" IS NULL) AS nulls FROM businesses
  UNION ALL SELECT 'businesses' AS table_name, 'naic_code_description' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "naic_code_description" IS NULL) AS nulls FROM businesses
  UNION ALL SELECT 'businesses' AS table_name, 'neighborhoods_analysis_boundaries' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "neighborhoods_analysis_boundaries" IS NULL) AS nulls FROM businesses
  UNION ALL SELECT 'businesses' AS table_name, 'supervisor_district' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "supervisor_district" IS NULL) AS nulls FROM businesses
  UNION ALL SELECT 'businesses' AS table_name, 'location' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "location" IS NULL) AS nulls FROM businesses
  UNION ALL SELECT 'metro_inventory' AS table_name, 'month_date_yyyymm' AS column_name, TRUE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "month_date_yyyymm" IS NULL) AS nulls FROM metro_inventory
  UNION ALL SELECT 'metro_inventory' AS table_name, 'cbsa_code' AS column_name, TRUE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "cbsa_code" IS NULL) AS nulls FROM metro_inventory
  UNION ALL SELECT 'metro_inventory' AS table_name, 'cbsa_title' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "cbsa_title" IS NULL) AS nulls FROM metro_inventory
  UNION ALL SELECT 'metro_inventory' AS table_name, 'hh_rank' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "hh_rank" IS NULL) AS nulls FROM metro_inventory
  UNION ALL SELECT 'metro_inventory' AS table_name, 'median_listing_price' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "median_listing_price" IS NULL) AS nulls FROM metro_inventory
  UNION ALL SELECT 'metro_inventory' AS table_name, 'active_listing_count' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "active_listing_count" IS NULL) AS nulls FROM metro_inventory
  UNION ALL SELECT 'metro_inventory' AS table_name, 'median_days_on_market' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "median_days_on_market" IS NULL) AS nulls FROM metro_inventory
  UNION ALL SELECT 'metro_inventory' AS table_name, 'new_listing_count' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "new_listing_count" IS NULL) AS nulls FROM metro_inventory
  UNION ALL SELECT 'metro_inventory' AS table_name, 'price_reduced_count' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "price_reduced_count" IS NULL) AS nulls FROM metro_inventory
  UNION ALL SELECT 'metro_inventory' AS table_name, 'pending_listing_count' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "pending_listing_count" IS NULL) AS nulls FROM metro_inventory
  UNION ALL SELECT 'metro_inventory' AS table_name, 'median_listing_price_per_square_foot' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "median_listing_price_per_square_foot" IS NULL) AS nulls FROM metro_inventory
  UNION ALL SELECT 'metro_inventory' AS table_name, 'median_square_feet' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "median_square_feet" IS NULL) AS nulls FROM metro_inventory
  UNION ALL SELECT 'metro_inventory' AS table_name, 'average_listing_price' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "average_listing_price" IS NULL) AS nulls FROM metro_inventory
  UNION ALL SELECT 'metro_inventory' AS table_name, 'total_listing_count' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "total_listing_count" IS NULL) AS nulls FROM metro_inventory
  UNION ALL SELECT 'metro_inventory' AS table_name, 'pending_ratio' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "pending_ratio" IS NULL) AS nulls FROM metro_inventory
  UNION ALL SELECT 'metro_inventory' AS table_name, 'quality_flag' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "quality_flag" IS NULL) AS nulls FROM metro_inventory
  UNION ALL SELECT 'metro_inventory' AS table_name, 'snapshot' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "snapshot" IS NULL) AS nulls FROM metro_inventory
  UNION ALL SELECT 'county_inventory' AS table_name, 'month_date_yyyymm' AS column_name, TRUE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "month_date_yyyymm" IS NULL) AS nulls FROM county_inventory
  UNION ALL SELECT 'county_inventory' AS table_name, 'county_fips' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "county_fips" IS NULL) AS nulls FROM county_inventory
  UNION ALL SELECT 'county_inventory' AS table_name, 'county_name' AS column_name, TRUE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "county_name" IS NULL) AS nulls FROM county_inventory
  UNION ALL SELECT 'county_inventory' AS table_name, 'median_listing_price' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "median_listing_price" IS NULL) AS nulls FROM county_inventory
  UNION ALL SELECT 'county_inventory' AS table_name, 'median_listing_price_per_square_foot' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "median_listing_price_per_square_foot" IS NULL) AS nulls FROM county_inventory
  UNION ALL SELECT 'county_inventory' AS table_name, 'active_listing_count' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "active_listing_count" IS NULL) AS nulls FROM county_inventory
  UNION ALL SELECT 'county_inventory' AS table_name, 'median_days_on_market' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "median_days_on_market" IS NULL) AS nulls FROM county_inventory
  UNION ALL SELECT 'county_inventory' AS table_name, 'quality_flag' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "quality_flag" IS NULL) AS nulls FROM county_inventory
  UNION ALL SELECT 'county_inventory' AS table_name, 'snapshot' AS column_name, FALSE AS required, count(*) AS rows,
       count(*) FILTER (WHERE "snapshot" IS NULL) AS nulls FROM county_inventory
)
SELECT table_name, column_name, required, rows, nulls,
       CASE WHEN rows = 0 THEN 0.0 ELSE nulls / rows END AS null_share
FROM counts
