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
rows AS (
    SELECT agency_name, complaint_type,
           count(*) OVER (PARTITION BY agency_name) AS count_sr_by_agency,
           count(*) OVER (PARTITION BY agency_name, complaint_type) AS count_sr_by_agency_complaint
    FROM cleaned
),
ranked AS (
    SELECT DISTINCT *, dense_rank() OVER (ORDER BY count_sr_by_agency DESC) AS agency_rank,
           dense_rank() OVER (PARTITION BY agency_name ORDER BY count_sr_by_agency_complaint DESC) AS complaint_rank
    FROM rows
)
SELECT agency_name, complaint_type, count_sr_by_agency, count_sr_by_agency_complaint,
       printf('%.2f', (count_sr_by_agency_complaint)::DOUBLE / (count_sr_by_agency) * 100) || ' %' AS percentage_in_agency
FROM ranked WHERE agency_rank <= 5 AND complaint_rank <= 3
