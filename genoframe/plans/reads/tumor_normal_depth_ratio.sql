WITH bins AS (
    SELECT tumor_set_id, contig, pos // 1000000 AS bin,
           sum(if(read_group_set_id = tumor_set_id, read_length, 0))::BIGINT AS tumor_bases,
           sum(if(read_group_set_id = normal_set_id, read_length, 0))::BIGINT AS normal_bases
    FROM mapped_reads JOIN pairs ON read_group_set_id IN (tumor_set_id, normal_set_id)
    WHERE mapping_quality >= 30 AND read_length > 0
    GROUP BY ALL
)
SELECT *, (tumor_bases / nullif(sum(tumor_bases) OVER pair, 0))
              / (nullif(normal_bases, 0) / sum(normal_bases) OVER pair) AS ratio
FROM bins
WINDOW pair AS (PARTITION BY tumor_set_id)
