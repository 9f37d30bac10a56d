SELECT incident_zip, count(*) AS count
FROM service_requests WHERE incident_zip IS NOT NULL
GROUP BY incident_zip
ORDER BY count DESC, incident_zip ASC NULLS LAST
LIMIT 10
