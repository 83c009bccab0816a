SELECT variant_set_id, contig, start_pos // 1000000 AS bin, count(*) AS n_records,
       sum(n_calls)::BIGINT AS n_calls, min(start_pos) AS first_pos, max(end_pos) AS reach,
       coalesce(any_value(n_samples), 0) AS n_samples, any_value(n_dropped) AS n_dropped
FROM variants
JOIN (SELECT variant_set_id, count(*) FILTER (contig IS NULL) AS n_dropped
      FROM all_records WHERE NOT in_biobank GROUP BY ALL) USING (variant_set_id)
LEFT JOIN (SELECT variant_set_id, count(*) AS n_samples FROM callsets GROUP BY ALL)
    USING (variant_set_id)
GROUP BY ALL
