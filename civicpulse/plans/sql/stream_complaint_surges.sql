WITH days AS (
    SELECT complaint_type, borough, created_date::DATE AS day, count(DISTINCT unique_key) AS requests
    FROM service_requests WHERE complaint_type IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT *, CASE WHEN day >= DATE '2010-01-29' THEN coalesce(sum(requests) OVER (
        PARTITION BY complaint_type, borough ORDER BY day RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING), 0) END AS before
    FROM days
)
SELECT complaint_type, borough, day, requests, before / 28 AS usual,
       CASE WHEN before IS NOT NULL THEN requests >= 5 AND 28 * requests >= 3 * before END AS surge
FROM compared
