WITH pairs AS (SELECT complaint_type, descriptor, count(*) AS count FROM service_requests GROUP BY ALL),
ranked AS (SELECT *, (dense_rank() OVER (PARTITION BY complaint_type ORDER BY count DESC))::INTEGER AS rank FROM pairs)
SELECT complaint_type, descriptor, count, rank FROM ranked WHERE rank <= 3
