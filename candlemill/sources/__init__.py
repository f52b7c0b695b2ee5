"""Input table readers and vendor API request and response formats."""
