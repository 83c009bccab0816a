SELECT read_id, read_group_set_id, contig, pos, base, quality FROM trusted_bases
