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
)
SELECT borough, count(*) AS count_service_requests, printf('%.2f', (count(*))::DOUBLE / ((SELECT count(*) FROM service_requests)) * 100) || ' %' AS percentage FROM cleaned GROUP BY borough
