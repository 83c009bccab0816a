SELECT a.variant_id AS left_variant_id, s.variant_id AS right_variant_id, a.contig, a.start_pos,
       (len(a.carrier_ids) + len(s.carrier_ids))::INTEGER AS n_carriers
FROM distinct_variants a JOIN distinct_variants s USING (site)
WHERE a.variant_set_id = 'atlas' AND s.variant_set_id = 'study'
