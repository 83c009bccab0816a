SELECT variant_set_id, count(variant_id) AS n_records,
       count(*) FILTER (NOT is_n_block) AS n_variants, count(*) FILTER (is_n_block) AS n_blocks
FROM (SELECT DISTINCT variant_set_id FROM variant_records)
LEFT JOIN (SELECT * FROM variants
           WHERE contig = '17' AND start_pos >= 41196311 AND start_pos < 41277499)
    USING (variant_set_id)
GROUP BY ALL
