"""Plans over aligned reads: search, coverage, quality, tumor/normal comparison and storage."""
