WITH counts AS (
    SELECT complaint_type, year(created_date)::INTEGER AS year, count(*) AS requests
    FROM service_requests WHERE complaint_type IS NOT NULL GROUP BY ALL
)
SELECT c.complaint_type, c.year, c.requests, p.requests AS previous_year_requests,
       (c.requests - p.requests)::DOUBLE / p.requests AS change_ratio
FROM counts c LEFT JOIN counts p ON p.complaint_type = c.complaint_type AND p.year = c.year - 1
