SELECT gene_id, g.variant_set_id, count(*) FILTER (NOT is_n_block) AS n_variants,
       count(*) FILTER (is_n_block) AS n_blocks,
       count(DISTINCT site) FILTER (n_alternates > 0) AS n_sites
FROM (SELECT * FROM gene_regions, (SELECT DISTINCT variant_set_id FROM callsets)) g
LEFT JOIN variants v
  ON v.variant_set_id = g.variant_set_id AND v.contig = g.contig
 AND g.start_pos <= v.start_pos AND v.start_pos < g.end_pos
GROUP BY ALL
