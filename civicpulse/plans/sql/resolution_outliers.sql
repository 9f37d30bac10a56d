WITH rows AS (
    SELECT unique_key, agency_name, (date_diff('second', date_trunc('second', created_date), date_trunc('second', closed_date)))::DOUBLE / 86400 AS days FROM service_requests WHERE status = 'Closed' AND closed_date IS NOT NULL
),
s AS (SELECT *, avg(days) OVER w AS a, stddev_samp(days) OVER w AS sd FROM rows WINDOW w AS (PARTITION BY agency_name))
SELECT unique_key, agency_name, days, a AS agency_avg_days, sd AS agency_stddev_days FROM s WHERE days > a + 3 * sd
