WITH rows AS (
    SELECT agency_name, date_trunc('month', created_date)::DATE AS month_start, status = 'Closed' AS closed,
           CASE WHEN status = 'Closed' AND closed_date IS NOT NULL THEN (date_diff('second', date_trunc('second', created_date), date_trunc('second', closed_date)))::DOUBLE / 86400 END AS days
    FROM service_requests
)
SELECT agency_name, month_start, count(*) AS requests, count(*) FILTER (WHERE closed) AS closed_requests,
       count(*) FILTER (WHERE closed)::DOUBLE / count(*) AS closed_share,
       quantile_disc(days, 0.5) AS median_days
FROM rows GROUP BY ALL
