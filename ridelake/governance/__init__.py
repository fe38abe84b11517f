"""Data governance: column tags, role-based masking, and audits of grants and masking."""
