SELECT unique_key, agency_name, count(*) OVER (PARTITION BY agency_name) AS agency_requests
FROM service_requests
