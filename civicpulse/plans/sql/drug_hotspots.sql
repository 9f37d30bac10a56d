WITH kept AS (SELECT borough, incident_zip FROM service_requests WHERE contains(complaint_type, 'Drug Activity')),
long AS (
    SELECT 'borough' AS dimension, borough AS value FROM kept
    UNION ALL SELECT 'incident_zip', incident_zip FROM kept
),
counted AS (SELECT dimension, value, count(*) AS count FROM long GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY count DESC, value ASC NULLS LAST) AS rn FROM counted
)
SELECT dimension, value, count FROM ranked WHERE rn <= 5
