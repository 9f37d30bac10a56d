WITH points AS (
    SELECT unique_key, any_value(complaint_type) AS complaint_type, any_value(radians(latitude)) AS p, any_value(longitude) AS longitude
    FROM service_requests
    WHERE latitude BETWEEN -85 AND 85 AND longitude >= -180 AND longitude < 180
    GROUP BY unique_key
)
SELECT zoom::INTEGER AS zoom,
       floor(2 ** zoom * (longitude + 180) / 360)::INTEGER AS tile_x,
       floor(2 ** zoom * (1 - ln(tan(p) + 1 / cos(p)) / pi()) / 2)::INTEGER AS tile_y,
       complaint_type, count(*) AS requests
FROM points, range(10, 18) AS zooms(zoom)
GROUP BY ALL
