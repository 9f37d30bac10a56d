SELECT unique_key, created_date, agency FROM service_requests
ORDER BY created_date ASC NULLS LAST, unique_key ASC NULLS LAST
