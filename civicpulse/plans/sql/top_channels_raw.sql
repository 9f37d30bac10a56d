SELECT open_data_channel_type, count(*) AS count
FROM service_requests 
GROUP BY open_data_channel_type
ORDER BY count DESC, open_data_channel_type ASC NULLS LAST
LIMIT 20
