"""Plans over variant records: search, cohort matching, genotypes and storage."""
