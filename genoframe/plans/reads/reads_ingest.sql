SELECT read_id, read_group_set_id, fragment_name, fragment_length, contig, pos, mapping_quality,
       if(has_alignment AND is_known, cigar, NULL) AS cigar, aligned_sequence,
       coalesce(len(aligned_quality), 0)::INTEGER AS n_qualities, mate_contig, mate_pos,
       if(is_known, 'stored', 'quarantined') AS status
FROM flat_reads JOIN read_cigars USING (read_id)
