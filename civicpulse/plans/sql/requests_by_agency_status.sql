SELECT agency, status, count(*) AS count FROM service_requests GROUP BY ALL
