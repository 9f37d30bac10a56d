WITH feed AS (
    SELECT unique_key, change_ts, change_id, op = 'delete' AS gone, CASE WHEN op <> 'delete' THEN status END AS state
    FROM (SELECT DISTINCT * FROM request_updates)
),
marked AS (
    SELECT *, lag(change_id) OVER w IS NULL OR lag(gone) OVER w <> gone OR lag(state) OVER w IS DISTINCT FROM state AS begins
    FROM feed WINDOW w AS (PARTITION BY unique_key ORDER BY change_ts, change_id)
),
stays AS (
    SELECT *, lead(change_ts) OVER w AS left_at, count(*) FILTER (WHERE NOT gone) OVER w AS position
    FROM marked WHERE begins WINDOW w AS (PARTITION BY unique_key ORDER BY change_ts, change_id)
)
SELECT unique_key, position::INTEGER AS position, state AS status, change_ts AS entered_at, left_at,
       (epoch(date_trunc('second', left_at)) - epoch(date_trunc('second', change_ts))) / 86400 AS days_in_status
FROM stays WHERE NOT gone
