SELECT borough, count(*) AS count
FROM service_requests 
GROUP BY borough
ORDER BY count DESC, borough ASC NULLS LAST
LIMIT 5
