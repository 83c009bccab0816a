WITH gained AS (
    SELECT tumor_set_id, t.contig, t.pos, t.base, t.n_bases / t.depth AS tumor_frequency,
           sum(if(n.base = t.base, n.n_bases, 0)) / sum(n.n_bases) AS normal_frequency
    FROM pairs
    JOIN base_shares t ON t.read_group_set_id = tumor_set_id
    JOIN base_shares n
      ON n.read_group_set_id = normal_set_id AND n.contig = t.contig AND n.pos = t.pos
    GROUP BY ALL
)
SELECT * FROM gained g
WHERE tumor_frequency >= 0.25 AND normal_frequency < 0.25
  AND NOT EXISTS (
      SELECT 1 FROM variants v
      WHERE regexp_full_match(g.contig, '[a-z]*[0-9]*')
        AND v.contig = regexp_replace(g.contig, '^[a-z]*', '')
        AND v.start_pos = g.pos AND v.end_pos = g.pos + 1
        AND list_contains(alternate_bases, g.base))
