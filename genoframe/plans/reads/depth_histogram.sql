WITH on_genome AS (
    SELECT * FROM depths JOIN contigs USING (contig) WHERE pos < contig_length
),
histogram AS (
    SELECT read_group_set_id, depth, count(*) AS n_positions
    FROM on_genome JOIN read_group_sets USING (read_group_set_id)
    GROUP BY ALL
    UNION ALL
    SELECT read_group_set_id, 0, (SELECT sum(contig_length)::BIGINT FROM contigs) - count(pos)
    FROM read_group_sets LEFT JOIN on_genome USING (read_group_set_id)
    GROUP BY read_group_set_id
)
SELECT *, (sum(n_positions) OVER (PARTITION BY read_group_set_id ORDER BY depth DESC))::BIGINT
              AS n_at_least
FROM histogram
WHERE n_positions > 0
