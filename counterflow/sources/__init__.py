"""Data sources: stored tables, CSV files, the source manifest and downloads."""
