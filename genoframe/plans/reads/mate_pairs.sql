SELECT read_group_set_id, fragment_name, count(*) AS n_reads,
       CASE WHEN n_reads = 1 THEN 'single'
            WHEN n_reads > 2 THEN 'multiple'
            WHEN NOT bool_or(is_mapped) THEN 'unmapped'
            WHEN NOT bool_and(is_mapped) THEN 'half_mapped'
            WHEN count(DISTINCT r.contig) = 2 THEN 'split'
            ELSE 'paired' END AS status,
       if(status = 'paired', min(r.contig), NULL) AS contig,
       if(status = 'paired', min(pos), NULL) AS start_pos,
       max(pos + read_length) - start_pos AS span
FROM distinct_reads r
WHERE fragment_name IS NOT NULL AND read_length > 0
GROUP BY read_group_set_id, fragment_name
