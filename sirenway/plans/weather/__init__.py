"""Reports on how weather affects incident counts and response times."""
