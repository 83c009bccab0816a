WITH both_sides AS (
    SELECT tumor_set_id, contig, pos, base,
           max(if(read_group_set_id = tumor_set_id, n_bases / depth, 0)) AS tumor_frequency,
           max(if(read_group_set_id = normal_set_id, n_bases / depth, 0)) AS normal_frequency
    FROM base_shares JOIN pairs ON read_group_set_id IN (tumor_set_id, normal_set_id)
    GROUP BY ALL
)
SELECT * FROM both_sides SEMI JOIN pair_alleles USING (tumor_set_id, contig, pos)
