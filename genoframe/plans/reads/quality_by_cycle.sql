SELECT read_group_set_id, base_index::INTEGER AS base_index, count(*) AS n_bases,
       count(quality) AS n_scored, avg(quality) AS mean_quality,
       count(*) FILTER (is_mapped AND mapping_quality >= 30 AND quality >= 30) AS n_passing
FROM (SELECT read_group_set_id, is_mapped, mapping_quality,
             unnest(range(read_length)) AS base_index, unnest(aligned_quality) AS quality
      FROM flat_reads)
WHERE base_index IS NOT NULL
GROUP BY ALL
