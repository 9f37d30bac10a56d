SELECT status, count(*) AS count_service_requests, printf('%.2f', (count(*))::DOUBLE / ((SELECT count(*) FROM service_requests)) * 100) || ' %' AS percentage
FROM service_requests GROUP BY status
