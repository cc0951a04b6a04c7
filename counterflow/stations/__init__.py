"""Counter register operations: lookup by name, deployment history and locations."""
