SELECT region_id, r.set_id, count(n_bases) AS n_reads, count(i.n_calls) AS n_records,
       count(*) FILTER (i.start_pos < r.start_pos) AS n_reaching_in,
       coalesce(sum(n_bases), 0)::BIGINT AS n_bases, coalesce(sum(i.n_calls), 0)::BIGINT AS n_calls
FROM scan_regions r
LEFT JOIN (SELECT read_group_set_id AS set_id, contig AS reference_name, pos AS start_pos,
                  pos + read_length AS end_pos, read_length AS n_bases, NULL AS n_calls
           FROM distinct_reads WHERE is_mapped
           UNION ALL
           SELECT variant_set_id, reference_name, start_pos, end_pos, NULL, n_calls
           FROM distinct_variants) i
    ON i.set_id = r.set_id AND i.reference_name = r.reference_name
   AND (i.start_pos >= r.start_pos AND i.start_pos < r.end_pos
        OR greatest(i.start_pos, r.start_pos) < least(i.end_pos, r.end_pos))
GROUP BY region_id, r.set_id
