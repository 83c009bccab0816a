SELECT locus_id, tumor_set_id, n.depth AS normal_depth, t.depth AS tumor_depth,
       n.alleles AS normal_alleles, t.alleles AS tumor_alleles, n.alleles <> t.alleles AS differs
FROM snp_loci
JOIN distinct_read_alleles t USING (contig, pos)
JOIN distinct_read_alleles n USING (contig, pos)
JOIN pairs ON t.read_group_set_id = tumor_set_id AND n.read_group_set_id = normal_set_id
