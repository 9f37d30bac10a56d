SELECT unique_key, (sign(date_diff('second', date_trunc('second', created_date), date_trunc('second', closed_date))) * ((abs(date_diff('second', date_trunc('second', created_date), date_trunc('second', closed_date))) * 25 + 108) // 216)) / 10000 AS resolution_days
FROM service_requests WHERE closed_date IS NOT NULL
