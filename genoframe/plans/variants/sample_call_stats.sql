WITH classed AS (
    SELECT variant_id, callset_id, list_max(genotype) > 0 AS carries,
           CASE WHEN len(genotype) = 0 OR list_min(genotype) < 0 THEN 'incomplete'
                WHEN list_max(genotype) = 0 THEN 'hom_ref'
                WHEN list_unique(genotype) = 1 THEN 'hom_alt'
                ELSE 'het' END AS kind
    FROM variant_calls WHERE n_alternates > 0
),
private AS (
    SELECT variant_id, min(callset_id) AS callset_id, variant_id AS private_id
    FROM classed WHERE carries GROUP BY variant_id HAVING count(DISTINCT callset_id) = 1
)
SELECT callset_id, count(kind) AS n_calls, count(*) FILTER (kind = 'incomplete') AS n_incomplete,
       count(*) FILTER (kind = 'hom_ref') AS n_hom_ref, count(*) FILTER (kind = 'het') AS n_het,
       count(*) FILTER (kind = 'hom_alt') AS n_hom_alt, count(DISTINCT private_id) AS n_private,
       1 - n_incomplete / nullif(n_calls, 0) AS call_rate
FROM callsets LEFT JOIN classed USING (callset_id) LEFT JOIN private USING (variant_id, callset_id)
GROUP BY callset_id
