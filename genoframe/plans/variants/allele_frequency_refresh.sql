SELECT variant_id, alt_index, alternate, count(*) FILTER (allele = alt_index) AS allele_count,
       count(*) FILTER (allele BETWEEN 0 AND n_alternates) AS allele_number,
       allele_count / nullif(allele_number, 0) AS af
FROM (SELECT variant_id, n_alternates, unnest(alternate_bases) AS alternate,
             generate_subscripts(alternate_bases, 1)::INTEGER AS alt_index
      FROM distinct_variants)
LEFT JOIN (SELECT variant_id, unnest(genotype) AS allele FROM variant_calls) USING (variant_id)
GROUP BY variant_id, alt_index, alternate
