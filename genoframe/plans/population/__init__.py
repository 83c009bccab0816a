"""Plans for sample similarity, population structure and relatedness."""
