SELECT read_group_set_id, pos, count(*) AS depth
FROM covered_positions JOIN contigs USING (contig)
WHERE contig = '21' AND read_pos >= 1 AND read_pos < contig_length
GROUP BY ALL
