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
located AS (SELECT * FROM cleaned WHERE incident_zip <> 'Unspecified' AND borough <> 'Unspecified'),
rows AS (
    SELECT DISTINCT complaint_type, borough, incident_zip,
           count(*) OVER (PARTITION BY complaint_type) AS count_sr_by_complaint,
           count(*) OVER (PARTITION BY complaint_type, incident_zip) AS count_sr_by_complaint_zipcode
    FROM located
),
ranked AS (
    SELECT *, dense_rank() OVER (ORDER BY count_sr_by_complaint DESC) AS complaint_rank,
           dense_rank() OVER (PARTITION BY complaint_type ORDER BY count_sr_by_complaint_zipcode DESC) AS zip_rank
    FROM rows
)
SELECT complaint_type, borough, incident_zip, count_sr_by_complaint, count_sr_by_complaint_zipcode,
       printf('%.2f', (count_sr_by_complaint_zipcode)::DOUBLE / (count_sr_by_complaint) * 100) || ' %' AS percentage_in_complaint
FROM ranked WHERE complaint_rank <= 5 AND zip_rank <= 3
