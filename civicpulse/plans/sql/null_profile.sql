WITH counts AS (
    SELECT 0 AS position, 'unique_key' AS column_name, count(*) FILTER (WHERE unique_key IS NULL) AS null_count, count(*) AS n FROM service_requests
    UNION ALL SELECT 1 AS position, 'created_date' AS column_name, count(*) FILTER (WHERE created_date IS NULL) AS null_count, count(*) AS n FROM service_requests
    UNION ALL SELECT 2 AS position, 'closed_date' AS column_name, count(*) FILTER (WHERE closed_date IS NULL) AS null_count, count(*) AS n FROM service_requests
    UNION ALL SELECT 3 AS position, 'agency' AS column_name, count(*) FILTER (WHERE agency IS NULL) AS null_count, count(*) AS n FROM service_requests
    UNION ALL SELECT 4 AS position, 'agency_name' AS column_name, count(*) FILTER (WHERE agency_name IS NULL) AS null_count, count(*) AS n FROM service_requests
    UNION ALL SELECT 5 AS position, 'complaint_type' AS column_name, count(*) FILTER (WHERE complaint_type IS NULL) AS null_count, count(*) AS n FROM service_requests
    UNION ALL SELECT 6 AS position, 'descriptor' AS column_name, count(*) FILTER (WHERE descriptor IS NULL) AS null_count, count(*) AS n FROM service_requests
    UNION ALL SELECT 7 AS position, 'location_type' AS column_name, count(*) FILTER (WHERE location_type IS NULL) AS null_count, count(*) AS n FROM service_requests
    UNION ALL SELECT 8 AS position, 'incident_zip' AS column_name, count(*) FILTER (WHERE incident_zip IS NULL) AS null_count, count(*) AS n FROM service_requests
    UNION ALL SELECT 9 AS position, 'incident_address' AS column_name, count(*) FILTER (WHERE incident_address IS NULL) AS null_count, count(*) AS n FROM service_requests
    UNION ALL SELECT 10 AS position, 'street_name' AS column_name, count(*) FILTER (WHERE street_name IS NULL) AS null_count, count(*) AS n FROM service_requests
    UNION ALL SELECT 11 AS position, 'cross_street_1' AS column_name, count(*) FILTER (WHERE cross_street_1 IS NULL) AS null_count, count(*) AS n FROM service_requests
    UNION ALL SELECT 12 AS position, 'cross_street_2' AS column_name, count(*) FILTER (WHERE cross_street_2 IS NULL) AS null_count, count(*) AS n FROM service_requests
    UNION ALL SELECT 13 AS position, 'intersection_street_1' AS column_name, count(*) FILTER (WHERE intersection_street_1 IS NULL) AS null_count, count(*) AS n FROM service_requests
    UNION ALL SELECT 14 AS position, 'intersection_street_2' AS column_name, count(*) FILTER (WHERE intersection_street_2 IS NULL) AS null_count, count(*) AS n FROM service_requests
    UNION ALL SELECT 15 AS position, 'address_type' AS column_name, count(*) FILTER (WHERE address_type IS NULL) AS null_count, count(*) AS n FROM service_requests
    UNION ALL SELECT 16 AS position, 'city' AS column_name, count(*) FILTER (WHERE city IS NULL) AS null_count, count(*) AS n FROM service_requests
    UNION ALL SELECT 17 AS position, 'landmark' AS column_name, count(*) FILTER (WHERE landmark IS NULL) AS null_count, count(*) AS n FROM service_requests
    UNION ALL SELECT 18 AS position, 'facility_type' AS column_name, count(*) FILTER (WHERE facility_type IS NULL) AS null_count, count(*) AS n FROM service_requests
    UNION ALL SELECT 19 AS position, 'status' AS column_name, count(*) FILTER (WHERE status IS NULL) AS null_count, count(*) AS n FROM service_requests
    UNION ALL SELECT 20 AS position, 'due_date' AS column_name, count(*) FILTER (WHERE due_date IS NULL) AS null_count, count(*) AS n FROM service_requests
    UNION ALL SELECT 21 AS position, 'resolution_description' AS column_name, count(*) FILTER (WHERE resolution_description IS NULL) AS null_count, count(*) AS n FROM service_requests
    UNION ALL SELECT 22 AS position, 'resolution_action_updated_date' AS column_name, count(*) FILTER (WHERE resolution_action_updated_date IS NULL) AS null_count, count(*) AS n FROM service_requests
    UNION ALL SELECT 23 AS position, 'community_board' AS column_name, count(*) FILTER (WHERE community_board IS NULL) AS null_count, count(*) AS n FROM service_requests
    UNION ALL SELECT 24 AS position, 'bbl' AS column_name, count(*) FILTER (WHERE bbl IS NULL) AS null_count, count(*) AS n FROM service_requests
    UNION ALL SELECT 25 AS position, 'borough' AS column_name, count(*) FILTER (WHERE borough IS NULL) AS null_count, count(*) AS n FROM service_requests
    UNION ALL SELECT 26 AS position, 'x_coordinate' AS column_name, count(*) FILTER (WHERE x_coordinate IS NULL) AS null_count, count(*) AS n FROM service_requests
    UNION ALL SELECT 27 AS position, 'y_coordinate' AS column_name, count(*) FILTER (WHERE y_coordinate IS NULL) AS null_count, count(*) AS n FROM service_requests
    UNION ALL SELECT 28 AS position, 'open_data_channel_type' AS column_name, count(*) FILTER (WHERE open_data_channel_type IS NULL) AS null_count, count(*) AS n FROM service_requests
    UNION ALL SELECT 29 AS position, 'park_facility_name' AS column_name, count(*) FILTER (WHERE park_facility_name IS NULL) AS null_count, count(*) AS n FROM service_requests
    UNION ALL SELECT 30 AS position, 'park_borough' AS column_name, count(*) FILTER (WHERE park_borough IS NULL) AS null_count, count(*) AS n FROM service_requests
    UNION ALL SELECT 31 AS position, 'vehicle_type' AS column_name, count(*) FILTER (WHERE vehicle_type IS NULL) AS null_count, count(*) AS n FROM service_requests
    UNION ALL SELECT 32 AS position, 'taxi_company_borough' AS column_name, count(*) FILTER (WHERE taxi_company_borough IS NULL) AS null_count, count(*) AS n FROM service_requests
    UNION ALL SELECT 33 AS position, 'taxi_pick_up_location' AS column_name, count(*) FILTER (WHERE taxi_pick_up_location IS NULL) AS null_count, count(*) AS n FROM service_requests
    UNION ALL SELECT 34 AS position, 'bridge_highway_name' AS column_name, count(*) FILTER (WHERE bridge_highway_name IS NULL) AS null_count, count(*) AS n FROM service_requests
    UNION ALL SELECT 35 AS position, 'bridge_highway_direction' AS column_name, count(*) FILTER (WHERE bridge_highway_direction IS NULL) AS null_count, count(*) AS n FROM service_requests
    UNION ALL SELECT 36 AS position, 'road_ramp' AS column_name, count(*) FILTER (WHERE road_ramp IS NULL) AS null_count, count(*) AS n FROM service_requests
    UNION ALL SELECT 37 AS position, 'bridge_highway_segment' AS column_name, count(*) FILTER (WHERE bridge_highway_segment IS NULL) AS null_count, count(*) AS n FROM service_requests
    UNION ALL SELECT 38 AS position, 'latitude' AS column_name, count(*) FILTER (WHERE latitude IS NULL) AS null_count, count(*) AS n FROM service_requests
    UNION ALL SELECT 39 AS position, 'longitude' AS column_name, count(*) FILTER (WHERE longitude IS NULL) AS null_count, count(*) AS n FROM service_requests
    UNION ALL SELECT 40 AS position, 'location' AS column_name, count(*) FILTER (WHERE location IS NULL) AS null_count, count(*) AS n FROM service_requests
)
SELECT column_name, null_count, CASE WHEN n > 0 THEN printf('%.2f', (null_count)::DOUBLE / (n) * 100) || ' %' END AS percentage
FROM counts ORDER BY null_count DESC, position ASC
