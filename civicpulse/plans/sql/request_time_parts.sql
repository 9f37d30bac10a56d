SELECT unique_key, created_date, year(created_date)::INTEGER AS year, month(created_date)::INTEGER AS month,
       hour(created_date)::INTEGER AS hour
FROM service_requests
