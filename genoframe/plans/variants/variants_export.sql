SELECT variant_id, variant_set_id, contig AS reference_name, start_pos, end_pos, reference_bases,
       created, coalesce(len(variant_names), 0)::INTEGER AS n_names, n_calls, alternates,
       coalesce(genotypes, '') AS genotypes
FROM variants
LEFT JOIN (SELECT variant_id,
                  string_agg(callset_id || '=' || coalesce(array_to_string(genotype, '/'), ''), ','
                             ORDER BY call_index) AS genotypes
           FROM variant_calls GROUP BY variant_id) USING (variant_id)
