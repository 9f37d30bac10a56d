SELECT change_id, unique_key, change_ts, op, u.status, agency_name, complaint_type, borough
FROM (SELECT DISTINCT * FROM request_updates) u
JOIN (SELECT DISTINCT unique_key, agency_name, complaint_type, borough FROM service_requests) USING (unique_key)
