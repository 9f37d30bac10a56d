WITH keys AS (
    SELECT unique_key, any_value(agency_name) AS agency_name, any_value(created_date) AS opened, any_value(closed_date) AS closed
    FROM service_requests GROUP BY unique_key
),
watched AS (
    SELECT agency_name, coalesce(closed < TIMESTAMP '2023-01-01', false) AS closes,
           (epoch(date_trunc('second', CASE WHEN closed < TIMESTAMP '2023-01-01' THEN closed ELSE TIMESTAMP '2023-01-01' END))
            - epoch(date_trunc('second', opened)))::BIGINT // 86400 AS day
    FROM keys WHERE opened < TIMESTAMP '2023-01-01' AND (closed IS NULL OR closed >= opened)
),
days AS (SELECT agency_name, day, count(*) AS ended, count(*) FILTER (WHERE closes) AS closed FROM watched GROUP BY ALL),
risk AS (
    SELECT agency_name, day, closed, sum(ended) OVER (PARTITION BY agency_name ORDER BY day DESC) AS at_risk FROM days
)
SELECT agency_name, day::INTEGER AS day, at_risk::BIGINT AS at_risk, closed,
       product(1 - closed / at_risk) OVER (PARTITION BY agency_name ORDER BY day) AS share_open
FROM risk WHERE closed > 0
