SELECT gene_id, tumor_set_id, count(*) AS n_compared, count(*) FILTER (differs) AS n_differing,
       1000000 * n_differing / n_compared AS per_megabase
FROM pair_alleles p
JOIN gene_regions g ON g.contig = p.contig AND start_pos <= pos AND pos < end_pos
GROUP BY gene_id, tumor_set_id
