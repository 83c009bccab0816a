SELECT contig, start_pos, end_pos, reference_bases, alternates, n_sets, n_calls,
       coalesce(array_to_string(list_sort(carrier_ids), ','), '') AS carriers
FROM merged_sites
