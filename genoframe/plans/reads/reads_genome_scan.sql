SELECT read_group_set_id, contig, count(*) AS n_reads,
       count(*) FILTER (mapping_quality >= 30) AS n_passing,
       avg(mapping_quality) AS mean_mapping_quality, min(pos) AS first_pos, max(pos) AS last_pos
FROM mapped_reads
GROUP BY ALL
