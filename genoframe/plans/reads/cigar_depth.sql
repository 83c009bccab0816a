SELECT read_group_set_id, contig, pos, count(*) FILTER (letter <> 'D') AS depth,
       count(*) FILTER (letter = 'D') AS n_deleted
FROM (SELECT read_group_set_id, contig, letter, pos + positions_before + unnest(range(n)) AS pos
      FROM mapped_reads JOIN read_cigars USING (read_id) JOIN read_units USING (read_id)
      WHERE is_known AND read_length > 0 AND letter IN ('M', '=', 'X', 'D'))
GROUP BY ALL
