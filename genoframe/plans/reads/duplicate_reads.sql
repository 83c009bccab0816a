SELECT read_id, read_group_set_id,
       first(read_id) OVER (placed ORDER BY coalesce(list_sum(aligned_quality), 0) DESC, read_id)
           AS kept_read_id,
       count(*) OVER placed AS group_size
FROM distinct_reads
WHERE is_mapped AND read_length > 0
WINDOW placed AS (PARTITION BY read_group_set_id, contig, pos, mate_contig, mate_pos)
QUALIFY read_id <> kept_read_id
