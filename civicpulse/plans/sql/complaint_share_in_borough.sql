WITH pairs AS (SELECT borough, complaint_type, count(*) AS pair_requests FROM service_requests GROUP BY ALL)
SELECT borough, complaint_type, sum(pair_requests) OVER (PARTITION BY borough) AS borough_requests, pair_requests,
       printf('%.2f', (pair_requests)::DOUBLE / (sum(pair_requests) OVER (PARTITION BY borough)) * 100) || ' %' AS percentage
FROM pairs
