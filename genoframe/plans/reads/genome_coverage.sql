WITH totals AS (
    SELECT read_group_set_id, contig, count(*) AS bases,
           count(DISTINCT pos) FILTER (pos < contig_length) AS covered
    FROM covered_positions JOIN contigs USING (contig)
    WHERE read_pos < contig_length
    GROUP BY ALL
)
SELECT read_group_set_id, contig, coalesce(bases, 0) AS n_bases,
       n_bases / contig_length AS coverage,
       coalesce(covered, 0) AS n_covered, n_covered / contig_length AS breadth
FROM (SELECT * FROM read_group_sets, contigs)
LEFT JOIN totals USING (read_group_set_id, contig)
