SELECT 'open_data_channel_type' AS column_name,
       count(*) FILTER (WHERE open_data_channel_type IS NOT NULL AND open_data_channel_type NOT IN ('PHONE','ONLINE','MOBILE','UNKNOWN','OTHER')) AS violation_count,
       count(*) FILTER (WHERE open_data_channel_type IS NULL) AS null_count,
       printf('%.2f', (count(*) FILTER (WHERE open_data_channel_type IS NOT NULL AND open_data_channel_type NOT IN ('PHONE','ONLINE','MOBILE','UNKNOWN','OTHER')))::DOUBLE / (count(*)) * 100) || ' %' AS percentage
FROM service_requests
