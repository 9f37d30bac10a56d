SELECT DISTINCT agency, agency_name FROM service_requests
