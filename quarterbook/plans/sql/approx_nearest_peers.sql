-- The five smallest of all distances between complete profiles.
WITH mart AS ${profitability_mart},
means AS (
    SELECT company_id, year, margin_name, avg(margin) AS mean
    FROM mart UNPIVOT (margin FOR margin_name IN (gross_margin, operating_margin, net_margin))
    WHERE abs(margin) <= 1 AND (SELECT max(year) FROM mart) - year BETWEEN 1 AND 3
    GROUP BY ALL
),
profiles AS (
    SELECT company_id, list(mean ORDER BY year, margin_name) AS profile FROM means GROUP BY ALL HAVING count(*) = 9
),
pairs AS (
    SELECT own.company_id, peer.company_id AS peer_id, list_distance(own.profile, peer.profile) AS distance
    FROM profiles own JOIN profiles peer ON own.company_id <> peer.company_id
)
SELECT company_id, (row_number() OVER (PARTITION BY company_id ORDER BY round(distance, 12), peer_id))::INT AS peer_no,
       peer_id, distance
FROM pairs
QUALIFY peer_no <= 5
