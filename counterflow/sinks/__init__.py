"""Output sinks: stored tables, published reports and operator notices."""
