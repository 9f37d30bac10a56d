SELECT unique_key, agency_name FROM service_requests WHERE NOT contains(agency_name, 'School')
