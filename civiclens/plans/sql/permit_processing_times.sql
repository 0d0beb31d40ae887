-- Days from filing to issue and from issue to completion, per permit type and issue month.
WITH p AS (SELECT DISTINCT ON (record_id) * FROM permits WHERE issued_date IS NOT NULL)
SELECT permit_type_definition AS permit_type, CAST(date_trunc('month', issued_date) AS DATE) AS month,
       count(*) AS permits,
       avg((epoch_us(issued_date) - epoch_us(filed_date)) / 1e6 / 86400.0) AS mean_days_to_issue,
       count(completed_date) AS completed,
       avg((epoch_us(completed_date) - epoch_us(issued_date)) / 1e6 / 86400.0) AS mean_days_to_complete
FROM p GROUP BY ALL
