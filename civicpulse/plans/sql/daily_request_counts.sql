SELECT created_date::DATE AS day, count(*) AS requests, count(*) FILTER (WHERE status = 'Closed') AS closed_requests
FROM service_requests GROUP BY ALL
