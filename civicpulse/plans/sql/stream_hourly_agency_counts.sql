SELECT time_bucket(INTERVAL 1 HOUR, created_date) AS window_start,
       time_bucket(INTERVAL 1 HOUR, created_date) + INTERVAL 1 HOUR AS window_end,
       agency_name, count(*) AS requests
FROM service_requests GROUP BY ALL
