SELECT read_group_set_id, contig, pos // 1000000 AS bin, count(DISTINCT read_id) AS n_reads,
       count(*) AS n_bases, count(*) / 1000000 AS coverage
FROM (SELECT DISTINCT * FROM covered_positions)
GROUP BY ALL
