SELECT agency_name, count(*) AS count
FROM service_requests 
GROUP BY agency_name
ORDER BY count DESC, agency_name ASC NULLS LAST
LIMIT 20
