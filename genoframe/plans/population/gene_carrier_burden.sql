SELECT gene_id, callset_id, count(DISTINCT site) AS n_sites
FROM (SELECT site, contig, start_pos AS pos, unnest(carrier_ids) AS callset_id
      FROM all_records WHERE in_biobank AND af < '0.05'::FLOAT) c
JOIN gene_regions g ON g.contig = c.contig AND start_pos <= pos AND pos < end_pos
GROUP BY ALL
