"""Reports that compare, explain and validate rankings."""
