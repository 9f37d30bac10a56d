WITH texts AS (
    SELECT unique_key, any_value(agency_name) AS agency_name,
           translate(any_value(resolution_description), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM service_requests WHERE resolution_description IS NOT NULL GROUP BY unique_key
),
parts AS (
    -- The mark x'01' is put after each end of a sentence, then the text is cut there.
    SELECT unique_key, agency_name, unnest(string_split(regexp_replace(text, '([.!?])([ \t\r\n])', '\1' || chr(1) || '\2', 'g'), chr(1))) AS part
    FROM texts
),
sentences AS (
    SELECT DISTINCT unique_key, agency_name,
           trim(regexp_replace(regexp_replace(part, '[0-9]+', '#', 'g'), '[ \t\r\n]+', ' ', 'g'), ' ') AS sentence
    FROM parts
),
totals AS (SELECT agency_name, count(*) AS total FROM texts GROUP BY agency_name)
SELECT s.agency_name, s.sentence, count(*) AS requests, count(*) / any_value(t.total) AS share
FROM sentences s JOIN totals t ON s.agency_name IS NOT DISTINCT FROM t.agency_name
WHERE s.sentence <> ''
GROUP BY s.agency_name, s.sentence
