SELECT variant_set_id, count(variant_id) AS n_records,
       count(*) FILTER (n_alternates > 0) AS n_variants,
       count(*) FILTER (n_alternates = 0) AS n_blocks,
       coalesce(string_agg('Reference: ' || contig || ' @ ' || start_pos, chr(10))
                FILTER (NOT is_n_block), '') AS site_lines
FROM (SELECT DISTINCT variant_set_id FROM variant_records)
LEFT JOIN (SELECT * FROM variants WHERE contig = '13' AND start_pos = 33628137)
    USING (variant_set_id)
GROUP BY ALL
