SELECT city, count(*) AS count
FROM service_requests 
GROUP BY city
ORDER BY count DESC, city ASC NULLS LAST
LIMIT 5
