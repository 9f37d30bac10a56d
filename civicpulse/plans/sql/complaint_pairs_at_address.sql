WITH seen AS (
    SELECT DISTINCT incident_address AS address, complaint_type AS type FROM service_requests
    WHERE incident_address IS NOT NULL AND complaint_type IS NOT NULL AND complaint_type <> 'Unspecified'
),
types AS (SELECT type, count(*) AS n FROM seen GROUP BY type),
pairs AS (
    SELECT a.type AS complaint_a, b.type AS complaint_b, count(*) AS n
    FROM seen a JOIN seen b ON a.address = b.address AND a.type < b.type GROUP BY ALL
)
SELECT complaint_a, complaint_b, a.n AS addresses_a, b.n AS addresses_b, p.n AS addresses_both,
       p.n * (SELECT count(DISTINCT address) FROM seen) / (a.n * b.n) AS lift
FROM pairs p JOIN types a ON a.type = complaint_a JOIN types b ON b.type = complaint_b
