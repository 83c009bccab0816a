SELECT read_group_set_id, contig, pos, count(DISTINCT read_id) AS depth
FROM covered_positions
GROUP BY ALL
