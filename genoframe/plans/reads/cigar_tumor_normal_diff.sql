WITH placed AS (
    SELECT read_group_set_id, contig, base,
           read_pos + positions_before + base_index - bases_before AS pos
    FROM trusted_bases JOIN read_units USING (read_id)
    WHERE letter IN ('M', '=', 'X') AND base_index >= bases_before AND base_index < bases_before + n
      AND read_id IN (SELECT read_id FROM distinct_reads JOIN read_cigars USING (read_id)
                      WHERE is_known AND cigar_bases = read_length)
),
called AS (
    SELECT read_group_set_id, contig, pos, depth,
           string_agg(if(4 * n_bases >= depth, base, ''), '' ORDER BY base) AS alleles
    FROM (SELECT read_group_set_id, contig, pos, base, count(*) AS n_bases,
                 (sum(count(*)) OVER (PARTITION BY read_group_set_id, contig, pos))::BIGINT AS depth
          FROM placed GROUP BY read_group_set_id, contig, pos, base)
    GROUP BY ALL
)
SELECT tumor_set_id, t.contig, t.pos, n.alleles AS normal_alleles, t.alleles AS tumor_alleles,
       n.depth AS normal_depth, t.depth AS tumor_depth
FROM pairs
JOIN called t ON t.read_group_set_id = tumor_set_id
JOIN called n ON n.read_group_set_id = normal_set_id AND n.contig = t.contig AND n.pos = t.pos
WHERE n.alleles <> t.alleles
