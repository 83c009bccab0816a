SELECT tumor_set_id, contig, pos, normal_alleles, tumor_alleles, normal_depth, tumor_depth
FROM pair_alleles
WHERE differs
