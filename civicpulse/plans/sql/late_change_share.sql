WITH keys AS (SELECT DISTINCT unique_key, agency FROM service_requests),
delivered AS (SELECT DISTINCT * FROM request_updates)
SELECT k.agency, count(*) AS changes,
       count(*) FILTER (WHERE d.change_ts - d.resolution_action_updated_date > INTERVAL 24 HOUR) AS late_changes,
       (count(*) FILTER (WHERE d.change_ts - d.resolution_action_updated_date > INTERVAL 24 HOUR))::DOUBLE / count(*) AS late_share
FROM delivered d JOIN keys k ON d.unique_key = k.unique_key
GROUP BY k.agency
