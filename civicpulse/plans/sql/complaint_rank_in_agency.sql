SELECT agency_name, complaint_type, count(*) AS requests,
       (dense_rank() OVER (PARTITION BY agency_name ORDER BY count(*) DESC))::INTEGER AS rank_in_agency
FROM service_requests GROUP BY agency_name, complaint_type
