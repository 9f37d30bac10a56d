SELECT hour(created_date)::INTEGER AS hour_of_the_day, count(*) AS count
FROM service_requests GROUP BY ALL
