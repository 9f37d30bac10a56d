WITH snapshot AS (SELECT DISTINCT * FROM service_requests),
changes AS (SELECT DISTINCT * FROM request_updates),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY unique_key ORDER BY change_ts DESC, change_id DESC) AS rn FROM changes
    ) WHERE rn = 1
)
SELECT s.unique_key,
       s.created_date,
       CASE WHEN l.op IS NOT NULL THEN l.closed_date ELSE s.closed_date END AS closed_date,
       s.agency,
       s.agency_name,
       s.complaint_type,
       s.descriptor,
       s.location_type,
       s.incident_zip,
       s.incident_address,
       s.street_name,
       s.cross_street_1,
       s.cross_street_2,
       s.intersection_street_1,
       s.intersection_street_2,
       s.address_type,
       s.city,
       s.landmark,
       s.facility_type,
       CASE WHEN l.op IS NOT NULL THEN l.status ELSE s.status END AS status,
       s.due_date,
       CASE WHEN l.op IS NOT NULL THEN l.resolution_description ELSE s.resolution_description END AS resolution_description,
       CASE WHEN l.op IS NOT NULL THEN l.resolution_action_updated_date ELSE s.resolution_action_updated_date END AS resolution_action_updated_date,
       s.community_board,
       s.bbl,
       s.borough,
       s.x_coordinate,
       s.y_coordinate,
       s.open_data_channel_type,
       s.park_facility_name,
       s.park_borough,
       s.vehicle_type,
       s.taxi_company_borough,
       s.taxi_pick_up_location,
       s.bridge_highway_name,
       s.bridge_highway_direction,
       s.road_ramp,
       s.bridge_highway_segment,
       s.latitude,
       s.longitude,
       s.location
FROM snapshot s LEFT JOIN latest l ON s.unique_key = l.unique_key
WHERE l.op IS NULL OR l.op <> 'delete'
