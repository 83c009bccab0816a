WITH indexed AS (
    SELECT callset_id, row_number() OVER (ORDER BY callset_id) - 1 AS idx FROM callsets
),
lists AS (
    SELECT variant_id,
           coalesce(string_agg(idx, ',' ORDER BY idx) FILTER (list_max(genotype) > 0), '')
               AS carriers,
           string_agg(idx, ',' ORDER BY idx) AS nonzero_carriers
    FROM variant_calls JOIN indexed USING (callset_id)
    WHERE len([g FOR g IN genotype IF g <> 0]) > 0
    GROUP BY variant_id
)
SELECT variant_id, contig, start_pos, carriers, nonzero_carriers
FROM variants JOIN lists USING (variant_id)
