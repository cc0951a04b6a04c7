"""Multi-step pipelines that ingest files, maintain stored tables and publish reports."""
