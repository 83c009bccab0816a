SELECT read_group_set_id, contig, pos, depth, alleles FROM alleles
