SELECT locus_id, l.variant_set_id, count(*) FILTER (n_alternates > 0) AS n_variants,
       count(*) FILTER (n_alternates = 0) AS n_blocks,
       len(list_distinct(flatten(list(coalesce(carrier_ids, []))))) AS n_carriers
FROM (SELECT * FROM snp_loci, (SELECT DISTINCT variant_set_id FROM callsets)) l
LEFT JOIN variants v
  ON v.variant_set_id = l.variant_set_id AND v.contig = l.contig
 AND start_pos <= pos AND pos < end_pos
GROUP BY ALL
