-- Distinct incident rows per police district, category, year and month.
SELECT police_district, incident_category, year(incident_date)::INT AS year,
       month(incident_date)::INT AS month, count(DISTINCT row_id) AS rows
FROM incidents GROUP BY ALL
