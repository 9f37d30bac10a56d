WITH changes AS (SELECT DISTINCT * FROM request_updates),
latest AS (
    SELECT *, row_number() OVER (PARTITION BY unique_key ORDER BY change_ts DESC, change_id DESC) AS rn FROM changes
)
SELECT unique_key, change_id, change_ts, status, closed_date, resolution_description, resolution_action_updated_date
FROM latest WHERE rn = 1 AND op = 'upsert'
