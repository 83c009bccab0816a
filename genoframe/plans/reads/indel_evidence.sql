WITH taken AS (
    SELECT * FROM distinct_reads JOIN read_cigars USING (read_id)
    WHERE is_mapped AND mapping_quality >= 30 AND read_length > 0 AND is_known
),
events AS (
    SELECT read_group_set_id, contig, pos + positions_before AS pos, operation AS kind,
           n AS indel_length, count(DISTINCT read_id) AS n_supporting
    FROM taken JOIN read_units USING (read_id)
    WHERE letter IN ('I', 'D')
    GROUP BY ALL
)
SELECT e.*, count(read_id) AS n_spanning
FROM events e
LEFT JOIN taken r
  ON r.read_group_set_id = e.read_group_set_id AND r.contig = e.contig
 AND r.pos <= e.pos AND e.pos < r.pos + cigar_positions
GROUP BY ALL
