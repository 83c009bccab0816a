WITH covering AS (
    SELECT *, 6889648 - pos + 1 AS shown, aligned_quality[shown] AS quality,
           min(pos) OVER (PARTITION BY read_group_set_id) AS origin
    FROM mapped_reads
    WHERE contig = '11' AND pos BETWEEN 6889648 - 1000 AND 6889648 AND pos + read_length > 6889648
)
SELECT read_group_set_id,
       row_number() OVER (PARTITION BY read_group_set_id ORDER BY pos, read_id) AS line_no, read_id,
       repeat(' ', pos - origin) || aligned_sequence[:shown]
           || '(' || coalesce(printf('%02d', quality), '??') || ') '
           || aligned_sequence[shown + 1:] AS line
FROM covering
UNION ALL
SELECT read_group_set_id, unnest([0, count(*) + 1]), NULL,
       repeat(' ', 6889648 - origin) || unnest(['v', '^'])
FROM covering
GROUP BY read_group_set_id, origin
