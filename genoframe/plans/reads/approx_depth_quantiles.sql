SELECT read_group_set_id, percentile, len(sorted) AS n_positions,
       sorted[(len(sorted) * percentile + 99) // 100] AS depth
FROM (SELECT read_group_set_id, list(depth ORDER BY depth) AS sorted,
             unnest([10, 50, 90, 99]) AS percentile
      FROM depths GROUP BY read_group_set_id)
