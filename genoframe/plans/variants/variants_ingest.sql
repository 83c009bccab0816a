SELECT variant_id, variant_set_id, contig, start_pos, end_pos, reference_bases,
       if(len(variant_names) > 0, array_to_string(variant_names, ','), NULL) AS name_list,
       if(n_alternates > 0, alternates, NULL) AS alternates, created,
       coalesce(cardinality(info), 0)::INTEGER AS n_info_keys, nullif(n_calls, 0) AS n_calls,
       if(n_calls > 0, len([c FOR c IN calls IF len(c.genotype_likelihood) > 0]), NULL)::INTEGER
           AS n_likelihoods
FROM variants
