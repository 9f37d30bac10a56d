SELECT coalesce(unique_key, 'Unspecified') AS unique_key,
       created_date,
       closed_date,
       coalesce(agency, 'Unspecified') AS agency,
       coalesce(agency_name, 'Unspecified') AS agency_name,
       coalesce(complaint_type, 'Unspecified') AS complaint_type,
       coalesce(descriptor, 'Unspecified') AS descriptor,
       coalesce(incident_zip, 'Unspecified') AS incident_zip,
       coalesce(city, 'Unspecified') AS city,
       coalesce(status, 'Unspecified') AS status,
       coalesce(resolution_description, 'Unspecified') AS resolution_description,
       resolution_action_updated_date,
       coalesce(community_board, 'Unspecified') AS community_board,
       coalesce(borough, 'Unspecified') AS borough,
       x_coordinate,
       y_coordinate,
       coalesce(open_data_channel_type, 'Unspecified') AS open_data_channel_type,
       coalesce(park_facility_name, 'Unspecified') AS park_facility_name,
       coalesce(park_borough, 'Unspecified') AS park_borough,
       latitude,
       longitude,
       coalesce(location, 'Unspecified') AS location
FROM service_requests WHERE open_data_channel_type IN ('PHONE','ONLINE','MOBILE','UNKNOWN','OTHER')
