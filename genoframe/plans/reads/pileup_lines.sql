WITH covering AS (
    SELECT r.*, locus, locus - pos + 1 AS shown, aligned_quality[shown] AS quality,
           min(pos) OVER (PARTITION BY read_group_set_id, r.contig, locus) AS origin
    FROM mapped_reads r
    JOIN (SELECT DISTINCT contig, pos AS locus FROM snp_loci) l
      ON l.contig = r.contig AND pos <= locus AND locus < pos + read_length
)
SELECT read_group_set_id, contig, locus,
       row_number() OVER (PARTITION BY read_group_set_id, contig, locus ORDER BY pos, read_id)
           AS line_no,
       read_id,
       repeat(' ', pos - origin) || aligned_sequence[:shown]
           || '(' || coalesce(printf('%02d', quality), '??') || ') '
           || aligned_sequence[shown + 1:] AS line
FROM covering
UNION ALL
SELECT read_group_set_id, contig, locus, unnest([0, count(*) + 1]), NULL,
       repeat(' ', locus - origin) || unnest(['v', '^'])
FROM covering
GROUP BY read_group_set_id, contig, locus, origin
