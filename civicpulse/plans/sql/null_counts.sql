SELECT
    count(*) FILTER (WHERE unique_key IS NULL) AS unique_key,
    count(*) FILTER (WHERE created_date IS NULL) AS created_date,
    count(*) FILTER (WHERE closed_date IS NULL) AS closed_date,
    count(*) FILTER (WHERE agency IS NULL) AS agency,
    count(*) FILTER (WHERE agency_name IS NULL) AS agency_name,
    count(*) FILTER (WHERE complaint_type IS NULL) AS complaint_type,
    count(*) FILTER (WHERE descriptor IS NULL) AS descriptor,
    count(*) FILTER (WHERE location_type IS NULL) AS location_type,
    count(*) FILTER (WHERE incident_zip IS NULL) AS incident_zip,
    count(*) FILTER (WHERE incident_address IS NULL) AS incident_address,
    count(*) FILTER (WHERE street_name IS NULL) AS street_name,
    count(*) FILTER (WHERE cross_street_1 IS NULL) AS cross_street_1,
    count(*) FILTER (WHERE cross_street_2 IS NULL) AS cross_street_2,
    count(*) FILTER (WHERE intersection_street_1 IS NULL) AS intersection_street_1,
    count(*) FILTER (WHERE intersection_street_2 IS NULL) AS intersection_street_2,
    count(*) FILTER (WHERE address_type IS NULL) AS address_type,
    count(*) FILTER (WHERE city IS NULL) AS city,
    count(*) FILTER (WHERE landmark IS NULL) AS landmark,
    count(*) FILTER (WHERE facility_type IS NULL) AS facility_type,
    count(*) FILTER (WHERE status IS NULL) AS status,
    count(*) FILTER (WHERE due_date IS NULL) AS due_date,
    count(*) FILTER (WHERE resolution_description IS NULL) AS resolution_description,
    count(*) FILTER (WHERE resolution_action_updated_date IS NULL) AS resolution_action_updated_date,
    count(*) FILTER (WHERE community_board IS NULL) AS community_board,
    count(*) FILTER (WHERE bbl IS NULL) AS bbl,
    count(*) FILTER (WHERE borough IS NULL) AS borough,
    count(*) FILTER (WHERE x_coordinate IS NULL) AS x_coordinate,
    count(*) FILTER (WHERE y_coordinate IS NULL) AS y_coordinate,
    count(*) FILTER (WHERE open_data_channel_type IS NULL) AS open_data_channel_type,
    count(*) FILTER (WHERE park_facility_name IS NULL) AS park_facility_name,
    count(*) FILTER (WHERE park_borough IS NULL) AS park_borough,
    count(*) FILTER (WHERE vehicle_type IS NULL) AS vehicle_type,
    count(*) FILTER (WHERE taxi_company_borough IS NULL) AS taxi_company_borough,
    count(*) FILTER (WHERE taxi_pick_up_location IS NULL) AS taxi_pick_up_location,
    count(*) FILTER (WHERE bridge_highway_name IS NULL) AS bridge_highway_name,
    count(*) FILTER (WHERE bridge_highway_direction IS NULL) AS bridge_highway_direction,
    count(*) FILTER (WHERE road_ramp IS NULL) AS road_ramp,
    count(*) FILTER (WHERE bridge_highway_segment IS NULL) AS bridge_highway_segment,
    count(*) FILTER (WHERE latitude IS NULL) AS latitude,
    count(*) FILTER (WHERE longitude IS NULL) AS longitude,
    count(*) FILTER (WHERE location IS NULL) AS location
FROM service_requests
