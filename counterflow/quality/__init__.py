"""Data quality checks for invalid deliveries, outages, faulty sensors and register mismatches."""
