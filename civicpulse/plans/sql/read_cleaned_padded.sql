SELECT coalesce(unique_key, 'Unspecified') AS unique_key,
       created_date,
       closed_date,
       coalesce(agency, 'Unspecified') AS agency,
       coalesce(agency_name, 'Unspecified') AS agency_name,
       coalesce(complaint_type, 'Unspecified') AS complaint_type,
       coalesce(descriptor, 'Unspecified') AS descriptor,
       NULL::VARCHAR AS location_type,
       coalesce(incident_zip, 'Unspecified') AS incident_zip,
       NULL::VARCHAR AS incident_address,
       NULL::VARCHAR AS street_name,
       NULL::VARCHAR AS cross_street_1,
       NULL::VARCHAR AS cross_street_2,
       NULL::VARCHAR AS intersection_street_1,
       NULL::VARCHAR AS intersection_street_2,
       NULL::VARCHAR AS address_type,
       coalesce(city, 'Unspecified') AS city,
       NULL::VARCHAR AS landmark,
       NULL::VARCHAR AS facility_type,
       coalesce(status, 'Unspecified') AS status,
       NULL::TIMESTAMP AS due_date,
       coalesce(resolution_description, 'Unspecified') AS resolution_description,
       resolution_action_updated_date,
       coalesce(community_board, 'Unspecified') AS community_board,
       NULL::VARCHAR AS bbl,
       coalesce(borough, 'Unspecified') AS borough,
       x_coordinate,
       y_coordinate,
       coalesce(open_data_channel_type, 'Unspecified') AS open_data_channel_type,
       coalesce(park_facility_name, 'Unspecified') AS park_facility_name,
       coalesce(park_borough, 'Unspecified') AS park_borough,
       NULL::VARCHAR AS vehicle_type,
       NULL::VARCHAR AS taxi_company_borough,
       NULL::VARCHAR AS taxi_pick_up_location,
       NULL::VARCHAR AS bridge_highway_name,
       NULL::VARCHAR AS bridge_highway_direction,
       NULL::VARCHAR AS road_ramp,
       NULL::VARCHAR AS bridge_highway_segment,
       latitude,
       longitude,
       coalesce(location, 'Unspecified') AS location
FROM service_requests WHERE open_data_channel_type IN ('PHONE','ONLINE','MOBILE','UNKNOWN','OTHER')
