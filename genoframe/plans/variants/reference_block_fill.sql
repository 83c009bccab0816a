WITH clinic_calls AS (SELECT * FROM variant_calls WHERE variant_set_id = 'clinic'),
wanted AS (
    SELECT variant_id, contig, start_pos, callset_id
    FROM distinct_variants JOIN callsets USING (variant_set_id)
    WHERE variant_set_id = 'clinic' AND n_alternates > 0
),
first_calls AS (
    SELECT variant_id, callset_id, arg_min(genotype, call_index) AS entries
    FROM clinic_calls GROUP BY ALL
),
vouched AS (
    SELECT variant_id, callset_id, true AS in_block
    FROM wanted w
    SEMI JOIN clinic_calls b
      ON b.callset_id = w.callset_id AND b.contig = w.contig
     AND b.start_pos <= w.start_pos AND w.start_pos < b.end_pos
     AND b.n_alternates = 0 AND list_distinct(b.genotype) = [0]
)
SELECT variant_id, callset_id,
       CASE WHEN entries IS NOT NULL THEN 'call' WHEN in_block THEN 'block' ELSE 'none' END
           AS evidence,
       CASE WHEN entries IS NOT NULL THEN coalesce(array_to_string(entries, '/'), '')
            WHEN in_block THEN '0/0' END AS genotype
FROM wanted
LEFT JOIN first_calls USING (variant_id, callset_id)
LEFT JOIN vouched USING (variant_id, callset_id)
