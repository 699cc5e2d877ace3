"""The ingest job, its individual sinks and failure recovery."""
