WITH split AS (
    SELECT variant_id, variant_set_id, contig, start_pos, end_pos, created, alternate_bases,
           coalesce(reference_bases, '') AS reference_bases,
           unnest(list_distinct(alternate_bases)) AS alternate
    FROM distinct_variants
),
kept AS (
    SELECT variant_id, alternate, callset_id,
           [CASE WHEN g < 0 OR g > n_alternates THEN -1
                 WHEN g > 0 AND alternate_bases[g] = alternate THEN 1 ELSE 0 END
            FOR g IN genotype] AS recoded
    FROM split s JOIN variant_calls USING (variant_id)
    QUALIFY row_number() OVER (
        PARTITION BY s.variant_set_id, s.contig, s.start_pos, s.end_pos, reference_bases, alternate,
                     callset_id
        ORDER BY len(recoded) = 0 OR list_contains(recoded, -1), created DESC NULLS LAST,
                 variant_id, call_index) = 1
)
SELECT variant_set_id, contig, start_pos, end_pos, reference_bases, alternate,
       count(DISTINCT variant_id) AS n_records, count(callset_id) AS n_calls,
       coalesce(sum(len([g FOR g IN recoded IF g = 1])), 0)::BIGINT AS allele_count,
       coalesce(sum(len([g FOR g IN recoded IF g >= 0])), 0)::BIGINT AS allele_number,
       coalesce(string_agg(callset_id, ',' ORDER BY callset_id) FILTER (list_contains(recoded, 1)),
                '') AS carriers
FROM split LEFT JOIN kept USING (variant_id, alternate)
GROUP BY variant_set_id, contig, start_pos, end_pos, reference_bases, alternate
