SELECT read_group_set_id, contig, min(pos) AS start_pos, max(pos) + 1 AS end_pos, depth
FROM (SELECT *, pos - row_number() OVER (PARTITION BY read_group_set_id, contig, depth ORDER BY pos)
                    AS run
      FROM depths)
GROUP BY read_group_set_id, contig, depth, run
