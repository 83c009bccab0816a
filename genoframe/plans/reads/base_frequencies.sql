SELECT read_group_set_id, contig, pos, base, n_bases, n_bases / depth AS frequency,
       4 * n_bases >= depth AS called
FROM base_shares
