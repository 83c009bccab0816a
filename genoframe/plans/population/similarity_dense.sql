WITH samples AS (
    SELECT callset_id FROM callsets WHERE variant_set_id IN ('atlas', 'study', 'clinic')
),
counted AS (
    SELECT callset_a, callset_b, count(*) AS n
    FROM (SELECT callset_a, unnest(carrier_ids) AS callset_b
          FROM (SELECT carrier_ids, unnest(carrier_ids) AS callset_a FROM merged_sites))
    GROUP BY ALL
)
SELECT callset_a, callset_b, coalesce(n, 0) AS shared
FROM (SELECT a.callset_id AS callset_a, b.callset_id AS callset_b FROM samples a, samples b)
LEFT JOIN counted USING (callset_a, callset_b)
