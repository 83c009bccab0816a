SELECT read_group_set_id, contig, pos // 1000000 AS bin, count(*) AS n_reads,
       sum(read_length)::BIGINT AS n_bases, min(pos) AS first_pos, max(pos + read_length) AS reach
FROM distinct_reads
WHERE is_mapped
GROUP BY ALL
