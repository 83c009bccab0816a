SELECT region_id, variant_id, contig,
       least(v.end_pos, r.end_pos) - greatest(v.start_pos, r.start_pos) AS overlap_bases,
       v.start_pos >= r.start_pos AND v.start_pos < r.end_pos AS starts_inside
FROM distinct_variants v
JOIN scan_regions r ON set_id = variant_set_id AND r.reference_name = v.reference_name
WHERE overlap_bases > 0
