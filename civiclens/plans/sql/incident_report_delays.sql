-- Report delay in days per incident category and incident month.
WITH i AS (
  SELECT *, (epoch_us(report_datetime) - epoch_us(incident_datetime)) / 1e6 / 86400.0 AS delay
  FROM (SELECT DISTINCT ON (row_id) * FROM incidents)
)
SELECT incident_category, CAST(date_trunc('month', incident_date) AS DATE) AS month, count(*) AS rows,
       avg(delay) AS mean_days_to_report, max(delay) AS max_days_to_report,
       count(*) FILTER (WHERE delay > 30) AS late_reports
FROM i GROUP BY ALL
