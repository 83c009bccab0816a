WITH samples AS (
    SELECT callset_id FROM callsets WHERE variant_set_id IN ('atlas', 'study', 'clinic')
),
entries AS (
    SELECT callset_id, count(*) AS n, sum(count(*)) OVER (PARTITION BY site) AS site_total
    FROM (SELECT site, unnest(carrier_ids) AS callset_id FROM merged_sites)
    JOIN samples USING (callset_id)
    GROUP BY site, callset_id
)
SELECT callset_id, coalesce(sum(n * n), 0)::BIGINT AS diagonal,
       coalesce(sum(n * site_total), 0)::BIGINT AS row_sum,
       row_sum / (SELECT count(*) FROM samples) AS row_mean
FROM samples LEFT JOIN entries USING (callset_id)
GROUP BY callset_id
