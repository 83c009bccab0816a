"""Column expressions for contig names, variants, genotypes and reads."""
