"""civiclens: chart-ready civic and housing tables computed as Spark jobs.

The library turns raw civic event records (311 service requests, police
incident reports, building permits, registered business locations) and
monthly housing-inventory history into the tables that charts and maps
consume: year-over-year monthly count matrices, captioned feeds of recent
geolocated events, rolling metric series, region-by-month panels and
data-quality reports.

Every operator is a lazy ``DataFrame -> DataFrame`` function or a ``Column``
expression, so many categories and regions are computed in one Spark plan.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
