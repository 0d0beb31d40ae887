-- Long-form date-time and date of every incident row.
SELECT row_id, strftime(incident_datetime, '%B %d, %Y %I:%M %p') AS datetime_label,
       strftime(incident_datetime, '%B %d, %Y') AS date_label
FROM (SELECT DISTINCT ON (row_id) * FROM incidents)
