"""Reports and jobs wired to a folder of stored tables."""
