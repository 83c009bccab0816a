SELECT variant_id, call_index, problem, variant_set_id, callset_id
FROM (SELECT variant_id, call_index, c.variant_set_id, callset_id,
             unnest([if(s.variant_set_id IS NULL, 'unknown_sample', NULL),
                     if(s.variant_set_id <> c.variant_set_id, 'wrong_set', NULL),
                     if(len(genotype) = 0, 'empty_genotype', NULL),
                     if(list_min(genotype) < -1 OR list_max(genotype) > n_alternates,
                        'bad_allele', NULL),
                     if(occurrence > 1, 'repeated_sample', NULL)]) AS problem
      FROM (SELECT *, row_number() OVER (PARTITION BY variant_id, callset_id ORDER BY call_index)
                          AS occurrence
            FROM record_calls) c
      LEFT JOIN callsets s USING (callset_id))
WHERE problem IS NOT NULL
