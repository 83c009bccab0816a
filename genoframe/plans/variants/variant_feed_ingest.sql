SELECT line_id, status, variant_id, variant_set_id, contig, start_pos, end_pos, created, n_calls
FROM feed_lines WHERE status = 'accepted'
UNION ALL BY NAME
SELECT line_id, status FROM feed_lines WHERE status <> 'accepted'
