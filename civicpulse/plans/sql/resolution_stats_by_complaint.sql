WITH rows AS (SELECT complaint_type, (date_diff('second', date_trunc('second', created_date), date_trunc('second', closed_date)))::DOUBLE / 86400 AS days FROM service_requests WHERE status = 'Closed')
SELECT complaint_type, count(*) AS closed_requests, avg(days) AS avg_days, max(days) AS max_days, min(days) AS min_days,
       stddev_samp(days) AS stddev_days, stddev_samp(days) / nullif(avg(days), 0) AS coefficient_var
FROM rows GROUP BY complaint_type
