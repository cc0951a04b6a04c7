"""Statistical models of the daily and hourly totals. All fits are deterministic."""
