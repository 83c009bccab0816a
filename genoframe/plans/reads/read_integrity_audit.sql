SELECT read_group_set_id, sum(n_copies)::BIGINT AS n_rows, count(*) AS n_reads,
       count(*) FILTER (NOT is_mapped) AS n_unmapped,
       count(*) FILTER (is_mapped AND contig_length IS NULL) AS n_unknown_contig,
       count(*) FILTER (pos + read_length > contig_length) AS n_past_end,
       count(*) FILTER (read_length = 0) AS n_no_sequence,
       count(*) FILTER (coalesce(len(aligned_quality), 0) <> read_length) AS n_quality_mismatch,
       count(*) FILTER (NOT is_known) AS n_unknown_operation,
       count(*) FILTER (is_mapped AND read_length > 0 AND is_known AND cigar_bases <> read_length)
           AS n_cigar_mismatch
FROM distinct_reads
JOIN (SELECT read_id, count(*) AS n_copies FROM aligned_reads GROUP BY ALL) USING (read_id)
JOIN read_cigars USING (read_id)
LEFT JOIN contigs USING (contig)
GROUP BY ALL
