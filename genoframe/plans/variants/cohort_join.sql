SELECT a.variant_id AS left_variant_id, s.variant_id AS right_variant_id, a.contig, a.start_pos,
       a.end_pos, a.n_calls + s.n_calls AS n_calls,
       coalesce(array_to_string(a.carrier_ids || s.carrier_ids, ','), '') AS carriers
FROM variants a JOIN variants s USING (site)
WHERE a.variant_set_id = 'atlas' AND s.variant_set_id = 'study'
