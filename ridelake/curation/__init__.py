"""Curate append-only bronze data into cleansed, deduplicated tables with one row per key."""
