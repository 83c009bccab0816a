SELECT *, CASE WHEN line_id IS NULL THEN 'kept'
               WHEN variant_id IN (SELECT variant_id FROM variants) THEN 'updated'
               ELSE 'inserted' END AS outcome
FROM (SELECT variant_id, variant_set_id, contig, start_pos, end_pos, created, n_calls, line_id
      FROM feed_lines WHERE status = 'accepted'
      UNION ALL
      SELECT variant_id, variant_set_id, contig, start_pos, end_pos, created, n_calls, NULL
      FROM variants)
QUALIFY row_number() OVER (PARTITION BY variant_id
                           ORDER BY created DESC NULLS LAST, line_id DESC NULLS LAST) = 1
