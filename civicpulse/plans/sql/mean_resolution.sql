SELECT agency, avg((date_diff('second', date_trunc('second', created_date), date_trunc('second', closed_date)))::DOUBLE / 86400) AS avg_resolution_time_in_days
FROM service_requests WHERE created_date IS NOT NULL AND closed_date IS NOT NULL
GROUP BY agency
