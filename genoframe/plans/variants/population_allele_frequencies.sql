SELECT *, allele_count / allele_number AS af,
       (sum(allele_count) OVER record - allele_count)
           / nullif(sum(allele_number) OVER record - allele_number, 0) AS other_af
FROM (SELECT variant_id, population, count(*) FILTER (allele > 0) AS allele_count,
             count(*) AS allele_number
      FROM (SELECT variant_id, callset_id, unnest(genotype) AS allele
            FROM variant_calls WHERE n_alternates > 0)
      JOIN callsets USING (callset_id)
      WHERE population IS NOT NULL AND allele >= 0
      GROUP BY ALL)
WINDOW record AS (PARTITION BY variant_id)
