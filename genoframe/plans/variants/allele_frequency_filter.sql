SELECT variant_id, variant_set_id, contig, start_pos, af FROM variants WHERE af >= '0.05'::FLOAT
