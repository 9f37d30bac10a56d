WITH cleaned AS (
    SELECT coalesce(borough, 'Unspecified') AS borough, status, created_date, closed_date
    FROM service_requests WHERE open_data_channel_type IN ('PHONE','ONLINE','MOBILE','UNKNOWN','OTHER')
),
rows AS (SELECT borough, (sign(date_diff('second', date_trunc('second', created_date), date_trunc('second', closed_date))) * ((abs(date_diff('second', date_trunc('second', created_date), date_trunc('second', closed_date))) * 25 + 108) // 216)) AS u FROM cleaned WHERE status = 'Closed'),
agg AS (
    SELECT borough, round(avg(u)) / 10000 AS avg_time, max(u) / 10000 AS max_time, min(u) AS min_u,
           round(stddev_samp(u) / 10000, 4) AS stddev
    FROM rows GROUP BY borough
)
SELECT borough, avg_time, max_time,
       CASE WHEN min_u IS NULL OR min_u < 0 THEN 'Undefined'
            ELSE (min_u // 10000)::VARCHAR || '.' || lpad((min_u % 10000)::VARCHAR, 4, '0') END AS min_time,
       stddev, round(stddev / nullif(avg_time, 0), 2) AS coefficient_var
FROM agg
