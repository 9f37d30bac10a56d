WITH long AS (
    SELECT 'agency' AS column_name, agency::VARCHAR AS value FROM service_requests
    UNION ALL SELECT 'agency_name' AS column_name, agency_name::VARCHAR AS value FROM service_requests
    UNION ALL SELECT 'complaint_type' AS column_name, complaint_type::VARCHAR AS value FROM service_requests
    UNION ALL SELECT 'status' AS column_name, status::VARCHAR AS value FROM service_requests
    UNION ALL SELECT 'incident_zip' AS column_name, incident_zip::VARCHAR AS value FROM service_requests
    UNION ALL SELECT 'city' AS column_name, city::VARCHAR AS value FROM service_requests
    UNION ALL SELECT 'borough' AS column_name, borough::VARCHAR AS value FROM service_requests
    UNION ALL SELECT 'open_data_channel_type' AS column_name, open_data_channel_type::VARCHAR AS value FROM service_requests
),
counted AS (SELECT column_name, value, count(*) AS count FROM long GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value ASC NULLS LAST) AS rn FROM counted)
SELECT column_name, value, count FROM ranked WHERE rn <= 20
