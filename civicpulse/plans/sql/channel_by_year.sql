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
    SELECT DISTINCT year(created_date)::INTEGER AS year, open_data_channel_type,
           count(*) OVER (PARTITION BY year(created_date)) AS count_sr_by_year,
           count(*) OVER (PARTITION BY year(created_date), open_data_channel_type) AS count_sr_by_year_channel
    FROM cleaned
)
SELECT year, open_data_channel_type, count_sr_by_year, count_sr_by_year_channel,
       printf('%.2f', (count_sr_by_year_channel)::DOUBLE / (count_sr_by_year) * 100) || ' %' AS percentage
FROM rows
