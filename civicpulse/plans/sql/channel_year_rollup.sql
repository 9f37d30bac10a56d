WITH cleaned AS (
    SELECT unique_key, created_date, closed_date, agency,
           coalesce(agency_name, 'Unspecified') AS agency_name,
           coalesce(complaint_type, 'Unspecified') AS complaint_type,
           coalesce(incident_zip, 'Unspecified') AS incident_zip,
           coalesce(status, 'Unspecified') AS status,
           coalesce(borough, 'Unspecified') AS borough,
           open_data_channel_type
    FROM service_requests
    WHERE open_data_channel_type IN ('PHONE','ONLINE','MOBILE','UNKNOWN','OTHER')
),
rows AS (SELECT year(created_date)::INTEGER AS year, open_data_channel_type FROM cleaned)
SELECT 'pair' AS level, year, open_data_channel_type, count(*) AS requests FROM rows GROUP BY year, open_data_channel_type
UNION ALL SELECT 'year', year, NULL, count(*) FROM rows GROUP BY year
UNION ALL SELECT 'total', NULL, NULL, count(*) FROM rows
