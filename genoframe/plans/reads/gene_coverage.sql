SELECT gene_id, read_group_set_id, sum(depth) / (end_pos - start_pos) AS mean_depth,
       max(depth) AS max_depth, count(*) AS n_covered, count(*) FILTER (depth >= 10) AS n_deep
FROM (SELECT read_group_set_id, contig, pos, count(*) AS depth
      FROM covered_positions WHERE mapping_quality >= 30 GROUP BY ALL) d
JOIN gene_regions g ON g.contig = d.contig AND start_pos <= pos AND pos < end_pos
GROUP BY gene_id, read_group_set_id, start_pos, end_pos
