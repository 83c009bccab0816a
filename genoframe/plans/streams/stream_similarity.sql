WITH carried AS (
    SELECT DISTINCT variant_id, callset_id FROM variant_calls JOIN callsets USING (callset_id)
    WHERE list_max(genotype) > 0
)
SELECT a.callset_id AS callset_a, b.callset_id AS callset_b, count(*) AS shared
FROM carried a JOIN carried b ON a.variant_id = b.variant_id AND a.callset_id <= b.callset_id
GROUP BY ALL
