SELECT variant_id, variant_set_id, contig, start_pos, end_pos, reference_bases,
       if(n_alternates > 0, alternates, NULL) AS alternates, n_calls
FROM variants v
SEMI JOIN scan_regions r
  ON set_id = variant_set_id AND r.reference_name = v.reference_name
 AND r.start_pos <= v.start_pos AND v.start_pos < r.end_pos
