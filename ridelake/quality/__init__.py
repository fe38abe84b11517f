"""Data quality: rule-based checks, profiling, lineage audits and reconciliation."""
