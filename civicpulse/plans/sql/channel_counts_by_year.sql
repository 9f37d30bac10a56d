SELECT year(created_date)::INTEGER AS created_year, open_data_channel_type, count(*) AS count
FROM service_requests WHERE open_data_channel_type IN ('PHONE','ONLINE','MOBILE','UNKNOWN','OTHER')
GROUP BY ALL
