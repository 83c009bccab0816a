WITH screened AS (
    SELECT variant_id, variant_set_id FROM distinct_variants
    WHERE variant_set_id IN ('atlas', 'study') AND n_alternates > 0
),
typed AS (
    SELECT variant_id, variant_set_id, callset_id, len([a FOR a IN genotype IF a > 0]) AS dosage
    FROM (SELECT * FROM variant_calls SEMI JOIN screened USING (variant_id)
          QUALIFY row_number() OVER (PARTITION BY variant_id, callset_id ORDER BY call_index) = 1)
    WHERE len(genotype) = 2 AND list_min(genotype) >= 0 AND list_max(genotype) <= n_alternates
),
staying AS (
    SELECT variant_set_id, callset_id
    FROM typed JOIN callsets USING (variant_set_id, callset_id)
    JOIN (SELECT variant_set_id, count(*) AS n FROM screened GROUP BY ALL) USING (variant_set_id)
    GROUP BY variant_set_id, callset_id, n HAVING 100 * count(*) >= 95 * n
),
counted AS (
    SELECT variant_id, variant_set_id, count(*) FILTER (dosage = 0) AS n_hom_ref,
           count(*) FILTER (dosage = 1) AS n_het, count(*) FILTER (dosage = 2) AS n_hom_alt,
           count(dosage) AS n_typed, 2 * least(n_hom_ref, n_hom_alt) + n_het AS n_rare
    FROM screened
    LEFT JOIN (FROM typed SEMI JOIN staying USING (variant_set_id, callset_id))
    USING (variant_id, variant_set_id)
    GROUP BY variant_id, variant_set_id
),
outcomes AS (
    SELECT variant_id, h = n_het AS is_observed,
           h * ln(2) + lgamma(n_typed + 1) + lgamma(n_rare + 1) + lgamma(2 * n_typed - n_rare + 1)
           - lgamma((n_rare - h) / 2 + 1) - lgamma(h + 1) - lgamma(n_typed - (n_rare + h) / 2 + 1)
           - lgamma(2 * n_typed + 1) AS log_p
    FROM (SELECT *, unnest(range(n_rare % 2, n_rare + 1, 2)) AS h FROM counted WHERE n_typed > 0)
),
tested AS (
    SELECT variant_id, sum(exp(other.log_p)) AS hwe_p
    FROM outcomes seen JOIN outcomes other USING (variant_id)
    WHERE seen.is_observed AND other.log_p <= seen.log_p + 1e-9 GROUP BY variant_id
)
SELECT variant_id, variant_set_id, coalesce(n, 0) AS n_samples, n_hom_ref, n_het, n_hom_alt, hwe_p,
       CASE WHEN n_typed = 0 OR 100 * n_typed < 95 * n THEN 'low_call_rate'
            WHEN 100 * n_rare < 2 * n_typed THEN 'rare'
            WHEN hwe_p < 1e-6 THEN 'disequilibrium' ELSE 'pass' END AS status
FROM counted LEFT JOIN tested USING (variant_id)
LEFT JOIN (SELECT variant_set_id, count(*) AS n FROM staying GROUP BY ALL) USING (variant_set_id)
