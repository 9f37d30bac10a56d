WITH latest AS (
    SELECT unique_key, op, closed_date FROM request_updates
    QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY change_ts DESC, change_id DESC) = 1
),
requests AS (
    SELECT s.unique_key, agency_name, complaint_type, date_trunc('second', created_date) AS opened, date_trunc('second', due_date) AS due,
           date_trunc('second', CASE WHEN l.op IS NOT NULL THEN l.closed_date ELSE s.closed_date END) AS closed
    FROM (SELECT DISTINCT * FROM service_requests) s LEFT JOIN latest l ON s.unique_key = l.unique_key
    WHERE l.op IS NULL OR l.op <> 'delete'
),
unclosed AS (
    SELECT *, epoch(TIMESTAMP '2023-01-01') - epoch(opened) AS age FROM requests
    WHERE opened < TIMESTAMP '2023-01-01' AND (closed IS NULL OR closed >= TIMESTAMP '2023-01-01')
),
done AS (
    SELECT agency_name, complaint_type, epoch(closed) - epoch(opened) AS took FROM requests
    WHERE closed < TIMESTAMP '2023-01-01' AND closed >= opened
)
SELECT u.unique_key, u.agency_name, u.complaint_type, any_value(u.age) / 86400 AS age_days,
       any_value(CASE WHEN u.due < TIMESTAMP '2023-01-01' THEN (epoch(TIMESTAMP '2023-01-01') - epoch(u.due)) / 86400 END) AS days_overdue,
       count(d.took) AS compared,
       CASE WHEN count(d.took) > 0 THEN count(*) FILTER (WHERE d.took < u.age) / count(d.took) END AS share_sooner
FROM unclosed u LEFT JOIN done d
  ON u.agency_name IS NOT DISTINCT FROM d.agency_name AND u.complaint_type IS NOT DISTINCT FROM d.complaint_type
GROUP BY u.unique_key, u.agency_name, u.complaint_type
