SELECT incident_zip, count(DISTINCT borough) AS boroughs, count(*) AS requests
FROM service_requests
WHERE incident_zip IS NOT NULL AND borough IS NOT NULL AND borough <> 'Unspecified'
GROUP BY incident_zip HAVING count(DISTINCT borough) >= 2
