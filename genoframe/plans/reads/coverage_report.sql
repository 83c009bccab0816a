SELECT s.read_group_set_id, count(read_id) AS n_reads,
       coalesce(sum(read_length), 0)::BIGINT AS n_bases, n_bases / contig_length AS coverage
FROM read_group_sets s
JOIN contigs c ON c.contig = '21'
LEFT JOIN mapped_reads r
  ON r.read_group_set_id = s.read_group_set_id AND r.contig = c.contig
 AND pos >= 1 AND pos < contig_length
GROUP BY s.read_group_set_id, contig_length
