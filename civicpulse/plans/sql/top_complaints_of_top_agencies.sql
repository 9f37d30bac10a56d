WITH agencies AS (
    SELECT agency_name FROM service_requests GROUP BY agency_name
    ORDER BY count(*) DESC, agency_name ASC NULLS LAST LIMIT 5
),
pairs AS (
    SELECT agency_name, complaint_type, count(*) AS count FROM service_requests
    WHERE agency_name IN (SELECT agency_name FROM agencies) GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY agency_name ORDER BY count DESC, complaint_type ASC NULLS LAST) AS rn
    FROM pairs
)
SELECT agency_name, complaint_type, count FROM ranked WHERE rn <= 5
