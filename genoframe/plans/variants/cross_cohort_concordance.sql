WITH namesakes AS (
    SELECT a.callset_id AS callset_a, b.callset_id AS callset_b
    FROM callsets a JOIN callsets b USING (callset_name)
    WHERE a.callset_id < b.callset_id AND a.variant_set_id <> b.variant_set_id
),
genotypes AS (
    SELECT site, callset_id, min(list_sort(genotype)) AS alleles
    FROM variant_calls WHERE n_alternates > 0 AND list_min(genotype) >= 0
    GROUP BY ALL HAVING count(DISTINCT list_sort(genotype)) = 1
),
compared AS (
    SELECT callset_a, callset_b, a.alleles = b.alleles AS is_equal
    FROM namesakes
    JOIN genotypes a ON a.callset_id = callset_a
    JOIN genotypes b ON b.callset_id = callset_b AND b.site = a.site
)
SELECT callset_a, callset_b, count(is_equal) AS n_compared, count(*) FILTER (is_equal) AS n_equal,
       n_equal / nullif(n_compared, 0) AS concordance
FROM namesakes LEFT JOIN compared USING (callset_a, callset_b)
GROUP BY callset_a, callset_b
