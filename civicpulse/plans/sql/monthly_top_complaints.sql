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
kept AS (SELECT month(created_date)::INTEGER AS month, complaint_type FROM cleaned WHERE complaint_type <> 'Unspecified'),
pairs AS (SELECT month, complaint_type, count(*) AS n FROM kept GROUP BY ALL),
ranked AS (
    SELECT *, sum(n) OVER (PARTITION BY month) AS m, dense_rank() OVER (PARTITION BY month ORDER BY n DESC) AS r FROM pairs
)
SELECT month, complaint_type AS recurrent_complaint_types, m AS count_sr_by_month, printf('%.2f', (m)::DOUBLE / ((SELECT count(*) FROM service_requests)) * 100) || ' %' AS percentage_month,
       n AS count_sr_by_month_complaint, printf('%.2f', (n)::DOUBLE / (m) * 100) || ' %' AS percentage_complaint_month
FROM ranked WHERE r <= 3
