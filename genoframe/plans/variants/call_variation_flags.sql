SELECT variant_id, callset_id, sample_idx, coalesce(list_max(genotype) > 0, false) AS has_variation
FROM variants
JOIN variant_calls USING (variant_id)
JOIN (SELECT callset_id, row_number() OVER (ORDER BY callset_id) - 1 AS sample_idx FROM callsets)
    USING (callset_id)
