SELECT unique_key, agency_name, complaint_type, created_date, closed_date FROM service_requests
WHERE status = 'Closed' AND closed_date IS NOT NULL AND closed_date >= created_date
