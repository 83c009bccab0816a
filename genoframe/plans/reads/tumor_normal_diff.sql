WITH shares AS (
    SELECT read_group_set_id, pos, base,
           count(*) / sum(count(*)) OVER (PARTITION BY read_group_set_id, pos) AS frequency
    FROM trusted_bases
    WHERE contig = '1' AND read_pos >= 100000000 AND read_pos < 101000000
    GROUP BY read_group_set_id, pos, base
),
called AS (
    SELECT read_group_set_id, pos,
           string_agg(if(frequency >= 0.25, base, ''), '' ORDER BY base) AS alleles
    FROM shares GROUP BY ALL
)
SELECT tumor_set_id, normal_set_id, t.pos, n.alleles AS normal_alleles, t.alleles AS tumor_alleles
FROM pairs
JOIN called t ON t.read_group_set_id = tumor_set_id
JOIN called n ON n.read_group_set_id = normal_set_id AND n.pos = t.pos
WHERE n.alleles <> t.alleles
