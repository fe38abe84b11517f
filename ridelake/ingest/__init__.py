"""Bronze ingestion from file feeds and table replication, both driven by control tables."""
