SELECT locus_id, read_id, read_group_set_id, l.pos - r.pos AS read_offset,
       aligned_sequence[read_offset + 1] AS base, aligned_quality[read_offset + 1] AS quality,
       r.pos - min(r.pos) OVER (PARTITION BY locus_id, read_group_set_id) AS indent
FROM distinct_reads r
JOIN snp_loci l ON l.contig = r.contig AND r.pos <= l.pos AND l.pos < r.pos + read_length
