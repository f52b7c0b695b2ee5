"""Price bar transformations: cleaning, rollups, coverage and audits."""
