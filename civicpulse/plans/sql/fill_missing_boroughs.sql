WITH located AS (
    SELECT unique_key, CASE WHEN borough <> 'Unspecified' THEN borough END AS given,
           CASE WHEN regexp_full_match(trim(incident_zip, ' '), '[0-9]{5}(-[0-9]{4})?') AND left(trim(incident_zip, ' '), 5) <> '00000'
                THEN left(trim(incident_zip, ' '), 5) END AS zip
    FROM service_requests
),
counts AS (SELECT zip, given, count(*) AS n FROM located WHERE zip IS NOT NULL AND given IS NOT NULL GROUP BY ALL),
most AS (SELECT zip, given AS of_zip FROM counts QUALIFY row_number() OVER (PARTITION BY zip ORDER BY n DESC, given) = 1)
SELECT unique_key, coalesce(given, of_zip, 'Unspecified') AS borough,
       CASE WHEN given IS NOT NULL THEN 'given' WHEN of_zip IS NOT NULL THEN 'zip' ELSE 'none' END AS borough_source
FROM located LEFT JOIN most USING (zip)
