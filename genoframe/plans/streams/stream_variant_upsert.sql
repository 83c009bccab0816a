SELECT variant_id, line_id, variant_set_id, contig, start_pos, end_pos, created, n_calls,
       count(*) OVER versions AS n_versions
FROM feed_lines
WHERE status = 'accepted'
WINDOW versions AS (PARTITION BY variant_id)
QUALIFY row_number() OVER (versions ORDER BY created DESC NULLS LAST, line_id DESC) = 1
