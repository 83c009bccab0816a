SELECT variant_id, variant_set_id, contig, start_pos FROM variants WHERE NOT is_n_block
