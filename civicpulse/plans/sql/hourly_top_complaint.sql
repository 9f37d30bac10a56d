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
kept AS (SELECT hour(created_date)::INTEGER AS hour, complaint_type FROM cleaned WHERE complaint_type <> 'Unspecified'),
pairs AS (SELECT hour, complaint_type, count(*) AS n FROM kept GROUP BY ALL),
hours AS (SELECT hour, sum(n) AS total, max(n) AS top FROM pairs GROUP BY hour)
SELECT p.hour, p.complaint_type AS recurrent_complaint_type, h.total AS count_sr_by_hour, p.n AS count_sr_by_hour_complaint,
       printf('%.2f', (h.total)::DOUBLE / ((SELECT count(*) FROM service_requests)) * 100) || ' %' AS percentage_hour
FROM pairs p JOIN hours h ON p.hour = h.hour AND p.n = h.top
