"""Category predicates, spellings, lookups and defaults used by the preset jobs.

Predicates are SQL boolean expressions over the raw input columns, so the
same text serves ``F.expr`` in Spark and the DuckDB cross-check.  Matching is
case- and space-exact; ``LIKE`` treats ``_`` as any one character.
"""

from __future__ import annotations

import datetime as dt

# Default report date of every job that needs a "today".
DEFAULT_AS_OF = dt.date(2025, 12, 1)
# First day counted by the service-request, permit and business trend charts.
TREND_START = dt.date(2020, 1, 1)
# First month of the county panel.
COUNTY_START = dt.date(2019, 1, 1)
# First month shown in the metro year matrices.
METRO_MATRIX_START = dt.date(2020, 1, 1)

# 311 categories of the year-over-year trend charts.
REQUEST_TREND_CATEGORIES: dict[str, str] = {
    "street_cleaning": "service_name = 'Street and Sidewalk Cleaning'",
    "graffiti": "service_name LIKE 'Graffiti%'",
    "encampments": "service_name IN ('Encampment', 'Encampments')",
    "tree_maintenance": "service_name = 'Tree Maintenance'",
    "abandoned_vehicles": ("service_subtype LIKE '%abandoned_vehicle%'"
                           " OR service_name = 'Abandoned Vehicle'"),
}

# 311 categories of the map feeds: the trend five plus four more.  They
# overlap: a human-waste case is also a street-cleaning case.
REQUEST_FEED_CATEGORIES: dict[str, str] = {
    **REQUEST_TREND_CATEGORIES,
    "sewage_backups": ("service_name = 'Sewer'"
                       " AND service_subtype = 'sewage_back-up_discharge'"),
    "street_sidewalk_defects": "service_name IN ('Sidewalk and Curb', 'Street Defect')",
    "human_waste": ("service_name = 'Street and Sidewalk Cleaning'"
                    " AND service_details = 'human_waste_or_urine'"),
    "noise_complaints": ("service_name = 'Noise' AND agency_responsible IN"
                         " ('Noise Report', 'Entertainment Commission',"
                         " 'DPH Environmental Health - Noise')"),
}

# Longest response time that the map's captions quote per 311 category, in days and in business days.
RESPONSE_DAYS = {"street_cleaning": 21, "graffiti": 20, "tree_maintenance": 90}
RESPONSE_BUSINESS_DAYS = {"abandoned_vehicles": 5, "sewage_backups": 1, "street_sidewalk_defects": 3}

# Police incident crime groups (trends and feeds).  Motor vehicle theft is in
# two groups.
INCIDENT_GROUPS: dict[str, str] = {
    "violent_crimes": "incident_category IN ('Homicide', 'Robbery', 'Assault', 'Sex Offense')",
    "property_crimes": ("incident_category IN ('Burglary', 'Larceny Theft',"
                        " 'Motor Vehicle Theft', 'Arson')"),
    "drug_offenses": "incident_category = 'Drug Offense'",
    "vehicle_related": ("incident_category IN ('Traffic Collision', 'Traffic Violation',"
                        " 'Motor Vehicle Theft')"),
    "firearms": ("incident_category IN ('Weapons Carrying Etc', 'Weapons Offense')"
                 " OR incident_subcategory IN ('Robbery - Armed with Gun', 'Assault - Gun',"
                 " 'Assault with a Gun', 'Discharge of a Firearm',"
                 " 'Illegal Discharge of a Firearm')"),
}

# Permit milestones: each category follows its own date column.
PERMIT_MILESTONES: dict[str, str] = {"issued": "issued_date", "completed": "completed_date"}

# The seven accepted spellings of the home city in the business registry.
HOME_CITY_SPELLINGS = ["San Francisco", "San Fran", "SF", "San Francisceo", "San Franciscce",
                       "San Francicsco", "Santo Francisco"]

# Metro area code of the home region.
HOME_CBSA_CODE = 41860

# Housing measures charted for the home metro.
METRO_CHART_METRICS = ["median_listing_price", "median_listing_price_per_square_foot",
                       "active_listing_count", "median_days_on_market"]

# Normalised names of the nine home-region counties.
HOME_COUNTIES = ["alameda, ca", "contra costa, ca", "marin, ca", "napa, ca", "san francisco, ca",
                 "san mateo, ca", "santa clara, ca", "solano, ca", "sonoma, ca"]

# Measure columns of the county history file, checked by the coercion report.
COUNTY_MEASURES = ["median_listing_price", "median_listing_price_per_square_foot",
                   "active_listing_count", "median_days_on_market"]

# Month labels of the matrices, and the news-style month abbreviations.
MONTH_LABELS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
NEWS_MONTHS = ["Jan.", "Feb.", "March", "April", "May", "June", "July", "Aug.", "Sept.", "Oct.",
               "Nov.", "Dec."]

# Default caption sentences per feed; {count} and {date} / {date_range} are filled in.
CAPTION_TEMPLATES = {
    "requests": "Showing {count} reports from {date}.",
    "incidents": "Showing {count} incidents from {date_range}.",
    "permits": "Showing {count} permits from {date_range}.",
    "businesses": "Showing {count} new businesses from {date_range}.",
}

# Columns each table's jobs read for time and category.
REQUIRED_COLUMNS = {
    "service_requests": ["requested_datetime", "service_name"],
    "incidents": ["incident_date", "incident_category"],
    "permits": ["issued_date", "completed_date"],
    "businesses": ["dba_start_date", "location_start_date", "city"],
    "metro_inventory": ["month_date_yyyymm", "cbsa_code"],
    "county_inventory": ["month_date_yyyymm", "county_name"],
}

# Time column of each event table, for the freshness check.
QUALITY_TIME_COLUMNS = {
    "service_requests": "requested_datetime",
    "incidents": "incident_datetime",
    "permits": "filed_date",
    "businesses": "location_start_date",
}

# Descriptive 311 dimensions of the summary sheet.
REQUEST_BREAKDOWN_DIMENSIONS = ["service_name", "source", "agency_responsible",
                                "police_district", "supervisor_district"]


def years_through(start: dt.date, as_of: dt.date) -> list[int]:
    """Calendar years shown by a matrix starting at ``start`` and reported on ``as_of``."""
    return list(range(start.year, as_of.year + 1))
