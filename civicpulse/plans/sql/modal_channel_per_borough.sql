WITH pairs AS (SELECT borough, open_data_channel_type, count(*) AS count FROM service_requests GROUP BY ALL)
SELECT borough, open_data_channel_type, count FROM pairs
WHERE count = (SELECT max(p.count) FROM pairs p WHERE p.borough IS NOT DISTINCT FROM pairs.borough)
