WITH requested AS (
    SELECT set_id AS variant_set_id,
           sum((end_pos - 1) // 1000000 - start_pos // 1000000 + 1)::BIGINT AS bins,
           sum(end_pos - start_pos)::BIGINT AS bases,
           sum(greatest(0, end_pos - greatest(start_pos, reached)))::BIGINT AS new_bases
    FROM (SELECT *, max(end_pos) OVER (PARTITION BY set_id, reference_name ORDER BY start_pos
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
          FROM scan_regions WHERE start_pos < end_pos)
    GROUP BY ALL
),
delivered AS (
    SELECT variant_set_id, count(*) AS records, count(contig) AS kept
    FROM (SELECT * FROM all_records WHERE NOT in_biobank) v
    SEMI JOIN scan_regions r
      ON set_id = variant_set_id AND r.reference_name = v.reference_name
     AND r.start_pos <= v.start_pos AND v.start_pos < r.end_pos
    GROUP BY ALL
)
SELECT variant_set_id, coalesce(bins, 0) AS n_bins, coalesce(bases, 0) AS bases_requested,
       coalesce(new_bases, 0) AS bases_distinct, coalesce(records, 0) AS n_read,
       coalesce(kept, 0) AS n_kept
FROM (SELECT DISTINCT variant_set_id FROM callsets)
LEFT JOIN requested USING (variant_set_id)
LEFT JOIN delivered USING (variant_set_id)
