SELECT agency, list_sort(list(DISTINCT agency_name)) AS names, count(DISTINCT agency_name)::INTEGER AS name_count
FROM service_requests WHERE agency_name IS NOT NULL
GROUP BY agency HAVING count(DISTINCT agency_name) >= 2
