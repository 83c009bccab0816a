SELECT read_id, read_group_set_id, contig, pos, mapping_quality, aligned_sequence
FROM mapped_reads
SEMI JOIN scan_regions
  ON set_id = read_group_set_id AND reference_name = contig AND start_pos <= pos AND pos < end_pos
