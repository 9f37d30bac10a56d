WITH keys AS (
    SELECT unique_key, any_value(incident_address) AS incident_address, any_value(complaint_type) AS complaint_type,
           any_value(created_date) AS created_date
    FROM service_requests GROUP BY unique_key
),
rows AS (SELECT * FROM keys WHERE incident_address IS NOT NULL AND complaint_type IS NOT NULL AND created_date IS NOT NULL),
marked AS (
    SELECT *, CASE WHEN lag(created_date) OVER w IS NULL OR created_date - lag(created_date) OVER w > INTERVAL 24 HOUR
                   THEN 1 ELSE 0 END AS start
    FROM rows WINDOW w AS (PARTITION BY incident_address, complaint_type ORDER BY created_date)
),
numbered AS (
    SELECT *, sum(start) OVER (PARTITION BY incident_address, complaint_type ORDER BY created_date
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS incident
    FROM marked
)
SELECT incident_address, complaint_type, min(created_date) AS first_created, max(created_date) AS last_created, count(*) AS requests
FROM numbered GROUP BY incident_address, complaint_type, incident
