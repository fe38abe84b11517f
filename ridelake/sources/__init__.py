"""Data sources and sinks: warehouse tables, snapshots, staged files and scratch storage."""
