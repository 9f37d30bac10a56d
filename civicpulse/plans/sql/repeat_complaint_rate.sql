WITH keys AS (
    SELECT unique_key, any_value(agency_name) AS agency_name, any_value(incident_address) AS incident_address,
           any_value(complaint_type) AS complaint_type, any_value(created_date) AS created_date
    FROM service_requests
    WHERE incident_address IS NOT NULL AND complaint_type IS NOT NULL
    GROUP BY unique_key
),
marked AS (
    SELECT *, CASE WHEN lag(created_date) OVER w IS NULL OR created_date - lag(created_date) OVER w > INTERVAL 24 HOUR
                   THEN 1 ELSE 0 END AS start
    FROM keys WHERE created_date IS NOT NULL
    WINDOW w AS (PARTITION BY agency_name, incident_address, complaint_type ORDER BY created_date)
)
SELECT agency_name, count(*) AS requests, sum(start) AS incidents,
       (count(*) - sum(start))::DOUBLE / count(*) AS repeat_share
FROM marked GROUP BY agency_name
