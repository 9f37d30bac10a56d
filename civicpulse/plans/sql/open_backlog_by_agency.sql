WITH keys AS (
    SELECT unique_key, any_value(agency_name) AS agency_name, any_value(created_date) AS created_date, any_value(closed_date) AS closed_date
    FROM service_requests GROUP BY unique_key
)
SELECT agency_name, count(*) AS open_requests, min(created_date) AS oldest_open_created
FROM keys
WHERE created_date < TIMESTAMP '2023-01-01 00:00:00' AND (closed_date IS NULL OR closed_date >= TIMESTAMP '2023-01-01 00:00:00')
GROUP BY agency_name
