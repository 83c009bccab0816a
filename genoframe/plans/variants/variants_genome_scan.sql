SELECT variant_set_id, contig, start_pos // 1000000 AS bin, count(*) AS n_records,
       count(*) FILTER (n_alternates > 0) AS n_variants_by_alt,
       count(*) FILTER (NOT is_n_block) AS n_variants_by_ref,
       count(*) FILTER ((n_alternates > 0) = is_n_block) AS n_disputed
FROM variants
GROUP BY ALL
