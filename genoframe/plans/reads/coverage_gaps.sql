WITH regions AS (
    SELECT * FROM scan_regions SEMI JOIN read_group_sets ON set_id = read_group_set_id
    WHERE start_pos < end_pos
),
covered AS (
    SELECT region_id, pos, depth
    FROM regions JOIN depths
      ON set_id = read_group_set_id AND reference_name = contig
         AND start_pos <= pos AND pos < end_pos
),
-- A gap is whatever lies between two deep positions or the region's borders.
gaps AS (
    SELECT region_id, pos + 1 AS gap_start,
           lead(pos) OVER (PARTITION BY region_id ORDER BY pos) AS gap_end
    FROM (SELECT region_id, pos FROM covered WHERE depth >= 10
          UNION ALL SELECT region_id, unnest([start_pos - 1, end_pos]) FROM regions)
    QUALIFY gap_start < gap_end
)
SELECT g.region_id, gap_start, gap_end, gap_end - gap_start - count(pos) AS n_uncovered
FROM gaps g LEFT JOIN covered c ON c.region_id = g.region_id AND gap_start <= pos AND pos < gap_end
GROUP BY g.region_id, gap_start, gap_end
