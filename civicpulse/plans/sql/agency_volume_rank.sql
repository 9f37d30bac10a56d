SELECT agency_name, count(*) AS requests, (dense_rank() OVER (ORDER BY count(*) DESC))::INTEGER AS volume_rank
FROM service_requests GROUP BY agency_name
