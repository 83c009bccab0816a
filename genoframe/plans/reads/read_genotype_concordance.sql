WITH compared AS (
    SELECT s.read_group_set_id,
           alleles = array_to_string(
               list_sort(list_distinct([if(g = 0, reference_bases, alternates) FOR g IN genotype])),
               ''
           ) AS agrees
    FROM variant_calls c
    JOIN distinct_variants v USING (variant_id)
    JOIN read_group_sets s USING (callset_id)
    JOIN distinct_read_alleles a
      ON a.read_group_set_id = s.read_group_set_id AND a.contig = v.contig AND a.pos = v.start_pos
    WHERE length(reference_bases) = 1 AND v.n_alternates = 1 AND length(alternates) = 1
      AND list_min(genotype) >= 0 AND list_max(genotype) <= 1 AND depth >= 8
)
SELECT read_group_set_id, callset_id, count(agrees) AS n_compared,
       count(*) FILTER (agrees) AS n_agreeing, n_agreeing / nullif(n_compared, 0) AS concordance
FROM read_group_sets LEFT JOIN compared USING (read_group_set_id)
WHERE callset_id IS NOT NULL
GROUP BY read_group_set_id, callset_id
