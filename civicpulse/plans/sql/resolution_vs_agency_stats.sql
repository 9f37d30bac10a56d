WITH rows AS (
    SELECT unique_key, agency_name, (date_diff('second', date_trunc('second', created_date), date_trunc('second', closed_date)))::DOUBLE / 86400 AS days FROM service_requests
    WHERE status = 'Closed' AND closed_date IS NOT NULL
)
SELECT unique_key, agency_name, days,
       avg(days) OVER w AS agency_avg_days, max(days) OVER w AS agency_max_days,
       min(days) OVER w AS agency_min_days, stddev_samp(days) OVER w AS agency_stddev_days
FROM rows WINDOW w AS (PARTITION BY agency_name)
